-- Go from the raw CSV folders to the yearly openings since 2010 with their total.
WITH establishments AS (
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
),
companies AS (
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
    FROM empresas_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
),
pairs AS (
    SELECT try_strptime(regexp_extract(e.f[11], '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM establishments e JOIN companies c ON e.f[1] = c.f[1]
),
yearly AS (
    SELECT year(opened)::INT AS data_de_inicio, count(*) AS frequencia
    FROM pairs
    WHERE year(opened) >= 2010
    GROUP BY ALL
)
SELECT data_de_inicio::VARCHAR AS data_de_inicio, frequencia FROM yearly
UNION ALL
SELECT 'Total', sum(frequencia)::BIGINT FROM yearly
