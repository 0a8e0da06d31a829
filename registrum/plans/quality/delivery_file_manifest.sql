-- Account for the lines of every delivered file: blank, accepted or rejected.
WITH delivered AS (
    SELECT 'empresas' AS dataset, 7 AS expected, * FROM empresas_csv
    UNION ALL
    SELECT 'estabelecimentos', 30, * FROM estabelecimentos_csv
    UNION ALL
    SELECT 'socios', 11, * FROM socios_csv
),
judged AS (
    SELECT *, CASE
        WHEN trim(texto, ' ') = '' THEN 'blank'
        WHEN regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
            AND len(regexp_extract_all(';' || texto, ';("(?:[^"]|"")*"|[^;]*)')) = expected
            THEN 'accepted'
        ELSE 'rejected'
    END AS outcome
    FROM delivered
    WHERE arquivo LIKE '%.csv'
)
SELECT
    dataset,
    arquivo,
    count(*) AS lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines
FROM judged
GROUP BY ALL
