-- Count the rows of each stored table after the three CSV folders were loaded.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY arquivo ORDER BY linha_id) AS line
    FROM (
        SELECT 'empresas/' || arquivo AS arquivo, linha_id, texto FROM empresas_csv
        UNION ALL
        SELECT 'estabelecimentos/' || arquivo, linha_id, texto FROM estabelecimentos_csv
        UNION ALL
        SELECT 'socios/' || arquivo, linha_id, texto FROM socios_csv
    )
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
counts AS (
    SELECT dataset, count(*) FILTER (trim(texto, ' ') <> '') AS row_count
    FROM (VALUES ('empresas'), ('estabelecimentos'), ('socios')) datasets (dataset)
    LEFT JOIN records ON dataset = split_part(arquivo, '/', 1)
    GROUP BY dataset
)
SELECT *, replace(format('{:,}', row_count), ',', '.') AS row_count_text FROM counts
