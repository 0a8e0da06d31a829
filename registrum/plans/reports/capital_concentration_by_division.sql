-- Measure how unequally share capital is spread within each economic division.
WITH capitals AS (
    SELECT cnpj_basico, max(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS capital
    FROM empresas
    GROUP BY ALL
),
divisions AS (
    SELECT cnpj_basico, min(cnae_fiscal_principal)[1:2] AS division
    FROM estabelecimentos
    WHERE identificador_matriz_filial = '1' AND regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')
    GROUP BY cnpj_basico
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY division ORDER BY capital) AS place
    FROM capitals JOIN divisions USING (cnpj_basico)
    WHERE capital > 0
)
SELECT
    division,
    count(*) AS companies,
    sum(capital) AS total_capital,
    median(capital) AS median_capital,
    (2 * sum(place * capital) / sum(capital) - count(*) - 1) / count(*) AS gini
FROM placed
GROUP BY division
