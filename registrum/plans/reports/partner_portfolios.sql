-- List the people who are partners in three or more companies, with what those add up to.
WITH seats AS (
    SELECT DISTINCT cnpj_basico, nome_do_socio_ou_razao_social AS name, cnpj_ou_cpf_do_socio AS document
    FROM socios
    WHERE identificador_de_socio = '2'
        AND cnpj_basico IS NOT NULL AND name IS NOT NULL AND document IS NOT NULL
),
capitals AS (
    SELECT cnpj_basico, max(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS capital
    FROM empresas
    GROUP BY ALL
)
SELECT
    name AS nome_do_socio_ou_razao_social,
    document AS cnpj_ou_cpf_do_socio,
    count(*) AS companies,
    count(*) FILTER (
        cnpj_basico IN (SELECT cnpj_basico FROM estabelecimentos WHERE situacao_cadastral = '02')
    ) AS active_companies,
    sum(capital) AS total_capital
FROM seats LEFT JOIN capitals USING (cnpj_basico)
GROUP BY name, document
HAVING count(*) >= 3
