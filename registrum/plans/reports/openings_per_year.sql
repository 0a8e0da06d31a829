-- Count the establishments of known companies opened in each year since 2010.
WITH pairs AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos JOIN empresas USING (cnpj_basico)
)
SELECT year(opened)::INT AS data_de_inicio, count(*) AS frequencia
FROM pairs
WHERE year(opened) >= 2010
GROUP BY ALL
