-- Report, in SQL through a view built on a view, the yearly openings with a total row.
WITH pairs AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos JOIN empresas USING (cnpj_basico)
),
yearly AS (
    SELECT year(opened)::INT AS data_de_inicio, count(*) AS count
    FROM pairs
    WHERE year(opened) >= 2010
    GROUP BY ALL
)
SELECT data_de_inicio::VARCHAR AS data_de_inicio, count FROM yearly
UNION ALL
SELECT 'Total', sum(count)::BIGINT FROM yearly
