-- Find addresses at which five or more different companies are registered.
WITH located AS (
    SELECT * REPLACE (
        replace(cep, '-', '') AS cep,
        upper(trim(logradouro, ' ')) AS logradouro,
        upper(trim(numero, ' ')) AS numero
    )
    FROM estabelecimentos
    WHERE regexp_full_match(replace(cep, '-', ''), '[0-9]{8}')
        AND cnpj_basico IS NOT NULL AND logradouro IS NOT NULL AND numero IS NOT NULL
)
SELECT
    cep,
    logradouro,
    numero,
    count(DISTINCT cnpj_basico) AS companies,
    count(DISTINCT cnpj_basico) FILTER (situacao_cadastral = '02') AS active_companies
FROM located
GROUP BY ALL
HAVING companies >= 5
