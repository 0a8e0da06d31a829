-- Load the establishment files, convert their three dates and publish four file layouts.
WITH fields AS (
    SELECT *, [
        nullif(CASE
            WHEN field[1] <> '"' THEN field
            WHEN regexp_full_match(field, '"([^"]|"")*"?')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            -- With text after its closing quote, a field keeps its quotes.
            ELSE '"' || replace(field[2:], '""', '"')
        END, '')
        FOR field IN regexp_extract_all(';' || texto, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS f
    FROM estabelecimentos_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
)
SELECT
    f[1] AS cnpj_basico,
    f[2] AS cnpj_ordem,
    f[3] AS cnpj_dv,
    f[4] AS identificador_matriz_filial,
    f[5] AS nome_fantasia,
    f[6] AS situacao_cadastral,
    try_strptime(regexp_extract(f[7], '^[0-9]{8}$'), '%Y%m%d')::DATE AS data_situacao_cadastral,
    f[8] AS motivo_situacao_cadastral,
    f[9] AS nome_da_cidade_no_exterior,
    f[10] AS pais,
    try_strptime(regexp_extract(f[11], '^[0-9]{8}$'), '%Y%m%d')::DATE AS data_de_inicio_atividade,
    f[12] AS cnae_fiscal_principal,
    f[13] AS cnae_fiscal_secundaria,
    f[14] AS tipo_de_logradouro,
    f[15] AS logradouro,
    f[16] AS numero,
    f[17] AS complemento,
    f[18] AS bairro,
    f[19] AS cep,
    f[20] AS uf,
    f[21] AS municipio,
    f[22] AS ddd_1,
    f[23] AS telefone_1,
    f[24] AS ddd_2,
    f[25] AS telefone_2,
    f[26] AS ddd_do_fax,
    f[27] AS fax,
    f[28] AS correio_eletronico,
    f[29] AS situacao_especial,
    try_strptime(regexp_extract(f[30], '^[0-9]{8}$'), '%Y%m%d')::DATE AS data_da_situacao_especial
FROM fields
