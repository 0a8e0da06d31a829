-- Find which activities are registered together, and how much more often than by chance.
WITH numbered AS (
    SELECT row_number() OVER () AS id, * FROM estabelecimentos
),
pieces AS (
    SELECT DISTINCT
        id, trim(unnest(list_prepend(cnae_fiscal_principal, split(cnae_fiscal_secundaria, ','))), ' ') AS code
    FROM numbered
),
codes AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS support
    FROM pieces
    WHERE regexp_full_match(code, '[0-9]{7}')
)
SELECT
    a.code AS cnae_a,
    b.code AS cnae_b,
    count(*) AS together,
    count(*) * (SELECT count(DISTINCT id) FROM codes) / (a.support * b.support) AS lift
FROM codes a JOIN codes b ON a.id = b.id AND a.code < b.code
GROUP BY a.code, b.code, a.support, b.support
HAVING count(*) >= 5
