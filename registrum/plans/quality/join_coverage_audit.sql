-- Measure how company keys overlap across the datasets, and what a join loses or multiplies.
WITH tagged AS (
    SELECT cnpj_basico, 1 AS c, 0 AS e, 0 AS p FROM empresas
    UNION ALL
    SELECT cnpj_basico, 0, 1, 0 FROM estabelecimentos
    UNION ALL
    SELECT cnpj_basico, 0, 0, 1 FROM socios
),
per_key AS (
    SELECT cnpj_basico, sum(c) AS c, sum(e) AS e, sum(p) AS p FROM tagged GROUP BY cnpj_basico
)
SELECT
    cnpj_basico IS NOT NULL AND c > 0 AS in_empresas,
    cnpj_basico IS NOT NULL AND e > 0 AS in_estabelecimentos,
    cnpj_basico IS NOT NULL AND p > 0 AS in_socios,
    count(cnpj_basico) AS key_count,
    sum(c)::BIGINT AS company_rows,
    sum(e)::BIGINT AS establishment_rows,
    sum(p)::BIGINT AS partner_rows,
    sum(if(cnpj_basico IS NULL, 0, c * e))::BIGINT AS joined_rows
FROM per_key
GROUP BY ALL
