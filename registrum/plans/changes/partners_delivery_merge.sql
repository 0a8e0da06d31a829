-- Give the companies that a later delivery covers their new partners, and store the result.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY arquivo ORDER BY linha_id) AS line
    FROM socios_csv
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
    ] AS f,
    regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
        AND len(f) = 11 AND f[1] IS NOT NULL AS accepted
    FROM records
    WHERE trim(texto, ' ') <> ''
),
doubtful AS (
    SELECT regexp_extract(texto, '^"?([^";]*)', 1) AS cnpj_basico FROM fields WHERE NOT accepted
),
delivered AS (
    SELECT
        f[1] AS cnpj_basico,
        f[2] AS identificador_de_socio,
        f[3] AS nome_do_socio_ou_razao_social,
        f[4] AS cnpj_ou_cpf_do_socio,
        f[5] AS qualificacao_do_socio,
        f[6] AS data_de_entrada_sociedade,
        f[7] AS pais,
        f[8] AS representante_legal,
        f[9] AS nome_do_representante,
        f[10] AS qualificacao_do_representante_legal,
        f[11] AS faixa_etaria
    FROM fields
    WHERE accepted
),
merged AS (
    SELECT *, 'kept' AS origin
    FROM socios ANTI JOIN delivered USING (cnpj_basico) ANTI JOIN doubtful USING (cnpj_basico)
    UNION ALL
    SELECT *, 'unconfirmed'
    FROM socios SEMI JOIN doubtful USING (cnpj_basico) ANTI JOIN delivered
        ON socios.cnpj_basico = delivered.cnpj_basico
        AND socios.nome_do_socio_ou_razao_social
            IS NOT DISTINCT FROM delivered.nome_do_socio_ou_razao_social
        AND socios.cnpj_ou_cpf_do_socio IS NOT DISTINCT FROM delivered.cnpj_ou_cpf_do_socio
    UNION ALL
    SELECT *, 'delivered' FROM delivered
)
SELECT * REPLACE (
    try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_de_entrada_sociedade
)
FROM merged
