-- Count register changes per day from a feed that resends some and publishes others late.
SELECT
    make_timestamp(epoch_us(alterado_em))::DATE AS change_day,
    operacao,
    count(DISTINCT alteracao_id) AS changes,
    count(DISTINCT alteracao_id) FILTER (
        epoch_us(publicado_em) - epoch_us(alterado_em) > 86400000000
    ) AS late_changes
FROM alteracoes
GROUP BY ALL
