-- Attach its company's record to every establishment.
WITH establishments AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE
            AS data_situacao_cadastral,
        try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE
            AS data_de_inicio_atividade,
        try_strptime(regexp_extract(data_da_situacao_especial, '^[0-9]{8}$'), '%Y%m%d')::DATE
            AS data_da_situacao_especial
    )
    FROM estabelecimentos
),
companies AS (
    SELECT * REPLACE (
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital_social_da_empresa
    )
    FROM empresas
)
SELECT * FROM establishments JOIN companies USING (cnpj_basico)
