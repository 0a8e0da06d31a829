-- Report the yearly openings since 2010 with a total row.
WITH pairs AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos JOIN empresas USING (cnpj_basico)
),
yearly AS (
    SELECT year(opened)::INT AS data_de_inicio, count(*) AS frequencia
    FROM pairs
    WHERE year(opened) >= 2010
    GROUP BY ALL
)
SELECT data_de_inicio::VARCHAR AS data_de_inicio, frequencia FROM yearly
UNION ALL
SELECT 'Total', sum(frequencia)::BIGINT FROM yearly
