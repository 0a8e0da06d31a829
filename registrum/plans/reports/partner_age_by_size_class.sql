-- Cross-tabulate the age bands of individual partners against their companies' size class.
SELECT
    porte_da_empresa,
    count(*) FILTER (faixa_etaria = '1') AS band_1,
    count(*) FILTER (faixa_etaria = '2') AS band_2,
    count(*) FILTER (faixa_etaria = '3') AS band_3,
    count(*) FILTER (faixa_etaria = '4') AS band_4,
    count(*) FILTER (faixa_etaria = '5') AS band_5,
    count(*) FILTER (faixa_etaria = '6') AS band_6,
    count(*) FILTER (faixa_etaria = '7') AS band_7,
    count(*) FILTER (faixa_etaria = '8') AS band_8,
    count(*) FILTER (faixa_etaria = '9') AS band_9,
    count(*) FILTER (regexp_full_match(faixa_etaria, '[1-9]') IS NOT TRUE) AS band_other,
    count(*) AS total
FROM socios JOIN empresas USING (cnpj_basico)
WHERE identificador_de_socio = '2'
GROUP BY ALL
