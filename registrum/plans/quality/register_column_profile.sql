-- Profile every raw column: missing, blank and distinct values, longest and commonest value.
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
frequencies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    dataset,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM column_list LEFT JOIN frequencies USING (dataset, column_name)
GROUP BY ALL
