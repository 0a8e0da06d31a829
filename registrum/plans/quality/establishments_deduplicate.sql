-- Publish one current record per establishment, chosen repeatably among copies and versions.
WITH chosen AS (
    SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) *
    FROM estabelecimentos
    WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL
    ORDER BY
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE DESC NULLS LAST,
        COLUMNS(*) DESC NULLS LAST
)
SELECT * REPLACE (
    try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_situacao_cadastral,
    try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_de_inicio_atividade,
    try_strptime(regexp_extract(data_da_situacao_especial, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_da_situacao_especial
)
FROM chosen
