-- Merge a later CSV delivery into the establishment table and store the result.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY arquivo ORDER BY linha_id) AS line
    FROM estabelecimentos_csv
    WHERE arquivo LIKE '%.csv'
),
files AS (
    SELECT arquivo, regexp_extract_all(
        string_agg(chr(10) || texto, '' ORDER BY line),
        '\n((?:"(?:[^"]|"")*"?)?[^;\n]*(?:;(?:"(?:[^"]|"")*"?)?[^;\n]*)*)', 1
    ) AS found
    FROM lines
    GROUP BY arquivo
),
mended AS (
    SELECT arquivo, record, len(string_split(record, chr(10))) AS size,
        sum(size) OVER (PARTITION BY arquivo ORDER BY place) - size + 1 AS start
    FROM (SELECT arquivo, unnest(found) AS record, generate_subscripts(found, 1) AS place FROM files)
    QUALIFY size > 1 AND regexp_full_match(';' || record, '(;("([^"]|"")*"|[^";]*))+')
),
records AS (
    SELECT lines.* REPLACE (coalesce(record, texto) AS texto)
    FROM lines LEFT JOIN mended
        ON lines.arquivo = mended.arquivo AND line >= start AND line < start + size
    WHERE start IS NULL OR line = start
),
fields AS (
    SELECT *, [
        nullif(if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(';' || texto, ';("(?:[^"]|"")*"?|[^;]*)', 1)
    ] AS f
    FROM records
    WHERE regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
),
delivered AS (
    SELECT
        f[1] AS cnpj_basico,
        f[2] AS cnpj_ordem,
        f[3] AS cnpj_dv,
        f[4] AS identificador_matriz_filial,
        f[5] AS nome_fantasia,
        f[6] AS situacao_cadastral,
        f[7] AS data_situacao_cadastral,
        f[8] AS motivo_situacao_cadastral,
        f[9] AS nome_da_cidade_no_exterior,
        f[10] AS pais,
        f[11] AS data_de_inicio_atividade,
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
        f[30] AS data_da_situacao_especial
    FROM fields
    WHERE len(f) = 30 AND f[1] IS NOT NULL
    QUALIFY linha_id = max(linha_id) OVER (PARTITION BY f[1], f[2])
),
merged AS (
    SELECT stored.*, 'kept' AS origin
    FROM estabelecimentos stored ANTI JOIN delivered
        ON stored.cnpj_basico = delivered.cnpj_basico
        AND stored.cnpj_ordem IS NOT DISTINCT FROM delivered.cnpj_ordem
    UNION ALL
    SELECT *, if(EXISTS (
        SELECT 1 FROM estabelecimentos stored
        WHERE stored.cnpj_basico = delivered.cnpj_basico
            AND stored.cnpj_ordem IS NOT DISTINCT FROM delivered.cnpj_ordem
    ), 'updated', 'inserted')
    FROM delivered
)
SELECT * REPLACE (
    try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_situacao_cadastral,
    try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_de_inicio_atividade,
    try_strptime(regexp_extract(data_da_situacao_especial, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_da_situacao_especial
)
FROM merged
