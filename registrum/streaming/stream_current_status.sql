-- Keep a live count of changed establishments by state and current status.
WITH latest AS (
    SELECT * FROM alteracoes
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem ORDER BY alterado_em DESC, alteracao_id DESC
    ) = 1
)
SELECT uf, situacao_cadastral, count(*) AS establishments
FROM latest
WHERE operacao <> 'D'
GROUP BY ALL
