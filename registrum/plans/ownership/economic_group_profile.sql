-- Add up the share capital and active establishments of each group of two or more companies.
WITH RECURSIVE seats AS (
    SELECT DISTINCT cnpj_basico, nome_do_socio_ou_razao_social AS name, cnpj_ou_cpf_do_socio AS document
    FROM socios
    WHERE identificador_de_socio = '2'
        AND cnpj_basico IS NOT NULL AND name IS NOT NULL AND document IS NOT NULL
),
links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[1:8] AS owner, cnpj_basico AS owned
    FROM socios
    WHERE identificador_de_socio = '1'
        AND cnpj_basico IS NOT NULL AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
),
ties AS (
    SELECT owner AS a, owned AS b FROM links
    UNION
    SELECT owned, owner FROM links
    UNION
    SELECT x.cnpj_basico, y.cnpj_basico FROM seats x JOIN seats y USING (name, document)
),
companies AS (
    SELECT cnpj_basico AS company FROM socios WHERE cnpj_basico IS NOT NULL
    UNION
    SELECT owner FROM links
),
reached AS (
    SELECT company, company AS origin FROM companies
    UNION
    SELECT b, origin FROM reached JOIN ties ON a = company
),
members AS (
    SELECT company AS cnpj_basico, min(origin) AS group_id FROM reached GROUP BY ALL HAVING count(*) > 1
),
capitals AS (
    SELECT cnpj_basico, max(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS capital
    FROM empresas
    GROUP BY ALL
),
trading AS (
    SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS branches
    FROM estabelecimentos
    WHERE situacao_cadastral = '02'
    GROUP BY ALL
)
SELECT
    group_id,
    count(*) AS companies,
    count(*) FILTER (branches > 0) AS active_companies,
    coalesce(sum(branches), 0)::BIGINT AS active_establishments,
    sum(capital) AS total_capital
FROM members LEFT JOIN capitals USING (cnpj_basico) LEFT JOIN trading USING (cnpj_basico)
GROUP BY group_id
