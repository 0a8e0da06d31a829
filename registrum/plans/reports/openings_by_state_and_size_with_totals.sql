-- Break yearly openings down by state and size class, with subtotals and a grand total.
WITH pairs AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos JOIN empresas USING (cnpj_basico)
),
recent AS (
    SELECT year(opened)::INT AS start_year, uf, porte_da_empresa FROM pairs WHERE year(opened) >= 2010
)
SELECT 'size' AS level, start_year, uf, porte_da_empresa, count(*) AS openings
FROM recent GROUP BY start_year, uf, porte_da_empresa
UNION ALL
SELECT 'state', start_year, uf, NULL, count(*) FROM recent GROUP BY start_year, uf
UNION ALL
SELECT 'year', start_year, NULL, NULL, count(*) FROM recent GROUP BY start_year
UNION ALL
SELECT 'total', NULL, NULL, NULL, nullif(count(*), 0) FROM recent
