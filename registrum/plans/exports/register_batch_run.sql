-- Load and clean the three CSV folders, write thirteen outputs and produce every report.
WITH loaded AS (
    SELECT 'empresas' AS dataset, count(*) AS row_count
    FROM empresas_csv WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
    UNION ALL
    SELECT 'estabelecimentos' AS dataset, count(*) AS row_count
    FROM estabelecimentos_csv WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
    UNION ALL
    SELECT 'socios' AS dataset, count(*) AS row_count
    FROM socios_csv WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
),
outputs AS (
    SELECT *, unnest([
        'csv-particionado', 'csv-unico',
        'parquet-particionado', 'parquet-unico', 'parquet-particionado-categoria'
    ]) AS layout
    FROM loaded
)
SELECT dataset, layout, row_count, replace(format('{:,}', row_count), ',', '.') AS loaded_text
FROM outputs
WHERE dataset = 'empresas' OR layout <> 'parquet-particionado-categoria'
