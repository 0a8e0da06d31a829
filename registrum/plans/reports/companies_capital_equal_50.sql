-- Find the companies whose share capital is exactly 50.
WITH companies AS (
    SELECT * REPLACE (
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital_social_da_empresa
    )
    FROM empresas
)
SELECT * FROM companies WHERE capital_social_da_empresa = 50
