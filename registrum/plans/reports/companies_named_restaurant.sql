-- Find the companies with RESTAURANTE in their name.
WITH companies AS (
    SELECT * REPLACE (
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital_social_da_empresa
    )
    FROM empresas
)
SELECT razao_social_nome_empresarial, natureza_juridica, porte_da_empresa, capital_social_da_empresa
FROM companies
WHERE contains(upper(razao_social_nome_empresarial), 'RESTAURANTE')
