-- Rank the hundred companies with the most active establishments and show their reach.
WITH names AS (
    SELECT cnpj_basico, min(razao_social_nome_empresarial) AS company_name FROM empresas GROUP BY ALL
),
networks AS (
    SELECT
        cnpj_basico,
        count(DISTINCT cnpj_ordem) AS establishments,
        count(DISTINCT uf) AS states,
        count(DISTINCT municipio) AS municipalities
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY establishments DESC, cnpj_basico))::INT AS place,
    cnpj_basico, company_name, establishments, states, municipalities
FROM networks LEFT JOIN names USING (cnpj_basico)
QUALIFY place <= 100
