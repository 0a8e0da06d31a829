-- List each establishment's trade name and municipality with the year and month it opened.
WITH dated AS (
    SELECT *, try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened
    FROM estabelecimentos
)
SELECT
    nome_fantasia,
    municipio,
    year(opened)::INT AS ano_de_inicio_atividade,
    month(opened)::INT AS mes_de_inicio_atividade
FROM dated
