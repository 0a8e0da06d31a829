-- Find the municipality and activity codes that the code lists lack, and count their rows.
WITH secondary AS (
    SELECT unnest(list_distinct([
        trim(piece, ' ') FOR piece IN string_split(cnae_fiscal_secundaria, ',')
    ])) AS code
    FROM estabelecimentos
),
unlisted AS (
    SELECT 'municipio' AS column_name, municipio AS code
    FROM estabelecimentos ANTI JOIN municipios USING (municipio)
    UNION ALL
    SELECT 'cnae_fiscal_principal', cnae_fiscal_principal
    FROM estabelecimentos ANTI JOIN cnaes ON cnae = cnae_fiscal_principal
    UNION ALL
    SELECT 'cnae_fiscal_secundaria', code FROM secondary ANTI JOIN cnaes ON cnae = code
)
SELECT *, count(*) AS row_count FROM unlisted WHERE code <> '' GROUP BY ALL
