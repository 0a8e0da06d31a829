-- Show which raw capitals and dates the cleaning turns into null, and how often.
WITH cells AS (
    SELECT 'empresas' AS dataset, *
    FROM empresas UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'estabelecimentos' AS dataset, *
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'socios' AS dataset, *
    FROM socios UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, value AS raw_value, count(*) AS row_count
FROM cells
WHERE value IS NOT NULL AND CASE
    WHEN column_name = 'capital_social_da_empresa'
        THEN TRY_CAST(replace(value, ',', '.') AS DOUBLE) IS NULL
    WHEN starts_with(column_name, 'data_')
        THEN try_strptime(regexp_extract(value, '^[0-9]{8}$'), '%Y%m%d')::DATE IS NULL
END
GROUP BY ALL
