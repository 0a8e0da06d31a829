-- List each partner's name and age band with the year they joined the company.
WITH dated AS (
    SELECT *, try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS entered
    FROM socios
)
SELECT nome_do_socio_ou_razao_social, faixa_etaria, year(entered)::INT AS ano_de_entrada FROM dated
