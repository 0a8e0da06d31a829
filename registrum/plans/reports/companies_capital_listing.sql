-- List legal form, size class and share capital of every company record.
WITH companies AS (
    SELECT * REPLACE (
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital_social_da_empresa
    )
    FROM empresas
)
SELECT natureza_juridica, porte_da_empresa, capital_social_da_empresa FROM companies
