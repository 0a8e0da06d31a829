-- Count the moves from each status to each other one in the change feed.
WITH instants AS (
    SELECT
        cnpj_basico,
        cnpj_ordem,
        make_timestamp(epoch_us(alterado_em)) AS valid_from,
        if(operacao = 'D', 'deleted', situacao_cadastral) AS status
    FROM alteracoes
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, alterado_em ORDER BY alteracao_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
),
moves AS (
    SELECT
        lag(status) OVER history AS from_status,
        status AS to_status,
        (epoch_us(valid_from) - epoch_us(lag(valid_from) OVER history)) / 86400e6 AS days
    FROM starts
    WINDOW history AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS transitions, avg(days) AS mean_days
FROM moves
WHERE days IS NOT NULL
GROUP BY ALL
