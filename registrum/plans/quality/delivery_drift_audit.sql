-- Measure how far a delivery's mix of codes is from that of the stored register.
WITH watched (dataset, column_name, place) AS (
    VALUES
        ('empresas', 'natureza_juridica', 3),
        ('empresas', 'porte_da_empresa', 6),
        ('estabelecimentos', 'identificador_matriz_filial', 4),
        ('estabelecimentos', 'situacao_cadastral', 6),
        ('estabelecimentos', 'cnae_fiscal_principal', 12),
        ('estabelecimentos', 'uf', 20),
        ('socios', 'identificador_de_socio', 2),
        ('socios', 'qualificacao_do_socio', 5),
        ('socios', 'faixa_etaria', 11)
),
lines AS (
    SELECT 'empresas' AS dataset, * FROM empresas_csv
    UNION ALL
    SELECT 'estabelecimentos', * FROM estabelecimentos_csv
    UNION ALL
    SELECT 'socios', * FROM socios_csv
),
fields AS (
    SELECT dataset, [
        nullif(CASE
            WHEN field[1] <> '"' THEN field
            WHEN regexp_full_match(field, '"([^"]|"")*"?')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            -- With text after its closing quote, a field keeps its quotes.
            ELSE '"' || replace(field[2:], '""', '"')
        END, '')
        FOR field IN regexp_extract_all(';' || texto, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS f
    FROM lines
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
),
stored AS (
    SELECT 'empresas' AS dataset, *
    FROM empresas UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'estabelecimentos', *
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'socios', *
    FROM socios UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT dataset, column_name, value, 0 AS is_new FROM stored
    UNION ALL
    SELECT dataset, column_name, f[place], 1 FROM fields JOIN watched USING (dataset)
),
shares AS (
    SELECT
        dataset,
        column_name,
        sum(1 - is_new) AS old_rows,
        sum(1 - is_new) / nullif(sum(sum(1 - is_new)) OVER whole_column, 0) AS old_share,
        sum(is_new) / nullif(sum(sum(is_new)) OVER whole_column, 0) AS new_share
    FROM cells
    GROUP BY dataset, column_name, value
    WINDOW whole_column AS (PARTITION BY dataset, column_name)
)
SELECT
    dataset,
    column_name,
    sum(abs(old_share - new_share)) / 2 AS shift,
    count(*) FILTER (old_rows = 0) AS new_values
FROM watched LEFT JOIN shares USING (dataset, column_name)
GROUP BY ALL
