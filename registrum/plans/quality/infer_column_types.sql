-- Work out each column's type from its values, and count the leading zeros at stake.
WITH column_list AS (
    SELECT table_name AS dataset, (ordinal_position - 1)::INT AS column_index, column_name
    FROM information_schema.columns
    WHERE table_name IN ('empresas', 'estabelecimentos', 'socios')
),
cells AS (
    SELECT 'empresas' AS dataset, *
    FROM empresas UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'estabelecimentos' AS dataset, *
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'socios' AS dataset, *
    FROM socios UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
judged AS (
    SELECT
        *,
        regexp_full_match(value, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM cells
    WHERE length(value) > 0
)
SELECT
    dataset,
    column_index,
    column_name,
    CASE
        WHEN bool_and(is_whole AND TRY_CAST(value AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS leading_zero_values
FROM column_list LEFT JOIN judged USING (dataset, column_name)
GROUP BY ALL
