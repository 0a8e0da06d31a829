-- Measure how many establishments of each opening year and size class last 1, 3 and 5 years.
WITH pairs AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos JOIN empresas USING (cnpj_basico)
),
observed AS (
    SELECT
        *,
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE AS closed,
        unnest([1, 3, 5]) AS horizon_years
    FROM pairs
)
SELECT
    year(opened)::INT AS start_year,
    porte_da_empresa,
    horizon_years,
    count(*) AS cohort_size,
    count(*) - count(*) FILTER (
        situacao_cadastral = '08' AND closed - opened BETWEEN 0 AND 365 * horizon_years
    ) AS survivors,
    survivors / cohort_size AS survival_rate
FROM observed
WHERE year(opened) BETWEEN 2010 AND 2024 - horizon_years
GROUP BY 1, 2, 3
