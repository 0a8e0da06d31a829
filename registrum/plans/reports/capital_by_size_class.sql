-- Report mean share capital and number of companies for each size class.
SELECT
    porte_da_empresa,
    avg(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS capital_social_medio,
    count(cnpj_basico) AS frequencia
FROM empresas
GROUP BY ALL
