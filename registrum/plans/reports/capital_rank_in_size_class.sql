-- Place every record's share capital among those of its size class, exactly.
WITH capitals AS (
    SELECT
        cnpj_basico,
        porte_da_empresa,
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital
    FROM empresas
)
SELECT
    *,
    rank() OVER (PARTITION BY porte_da_empresa ORDER BY capital DESC) AS capital_rank,
    cume_dist() OVER (PARTITION BY porte_da_empresa ORDER BY capital) AS share_at_or_below
FROM capitals
WHERE capital IS NOT NULL
