-- Count the partners who joined a company in each year since 2010.
WITH dated AS (
    SELECT *, try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS entered
    FROM socios
)
SELECT year(entered)::INT AS ano_de_entrada, count(*) AS count
FROM dated
WHERE year(entered) >= 2010
GROUP BY ALL
