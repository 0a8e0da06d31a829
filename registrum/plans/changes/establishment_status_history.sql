-- Turn the change feed into periods during which each establishment kept one status.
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
)
SELECT
    cnpj_basico,
    cnpj_ordem,
    valid_from,
    lead(valid_from) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from) AS valid_to,
    status
FROM starts
