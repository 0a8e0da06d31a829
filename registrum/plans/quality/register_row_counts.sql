-- Count the rows of each dataset, as a number and with points between thousands.
WITH counts AS (
    SELECT 'empresas' AS dataset, count(*) AS row_count FROM empresas
    UNION ALL
    SELECT 'estabelecimentos' AS dataset, count(*) AS row_count FROM estabelecimentos
    UNION ALL
    SELECT 'socios' AS dataset, count(*) AS row_count FROM socios
)
SELECT *, replace(format('{:,}', row_count), ',', '.') AS row_count_text FROM counts
