-- Report, in SQL, the mean share capital of each size class.
SELECT
    porte_da_empresa,
    avg(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS Media
FROM empresas
GROUP BY ALL
