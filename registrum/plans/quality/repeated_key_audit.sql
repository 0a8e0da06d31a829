-- Find keys that occur more than once, telling plain copies from conflicting records.
SELECT
    'estabelecimentos' AS dataset,
    cnpj_basico,
    cnpj_ordem,
    count(*) AS row_count,
    count(DISTINCT estabelecimentos) AS version_count
FROM estabelecimentos
WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL
GROUP BY cnpj_basico, cnpj_ordem
HAVING count(*) > 1
UNION ALL
SELECT 'empresas', cnpj_basico, NULL, count(*), count(DISTINCT empresas)
FROM empresas
WHERE cnpj_basico IS NOT NULL
GROUP BY cnpj_basico
HAVING count(*) > 1
