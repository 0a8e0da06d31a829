-- Validate a delivery's CSV lines and set aside those that a lenient load would damage.
WITH lines AS (
    SELECT 'empresas' AS dataset, 7 AS expected, * FROM empresas_csv
    UNION ALL
    SELECT 'estabelecimentos' AS dataset, 30 AS expected, * FROM estabelecimentos_csv
    UNION ALL
    SELECT 'socios' AS dataset, 11 AS expected, * FROM socios_csv
),
counted AS (
    SELECT *, CASE
        WHEN regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
        THEN len(regexp_extract_all(';' || texto, ';("([^"]|"")*"|[^";]*)'))::INT
    END AS field_count
    FROM lines
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
)
SELECT
    dataset,
    linha_id,
    arquivo,
    CASE
        WHEN field_count IS NULL THEN 'quoting'
        WHEN field_count < expected THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS reason,
    field_count,
    texto
FROM counted
WHERE field_count IS DISTINCT FROM expected
