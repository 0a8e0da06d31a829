-- Find e-mail addresses and phone numbers so common that they are agents' or placeholders.
WITH contacts AS (
    SELECT 'email' AS kind, nullif(lower(trim(correio_eletronico, ' ')), '') AS contact
    FROM estabelecimentos
    UNION ALL
    SELECT 'phone', ddd_1 || ' ' || telefone_1 FROM estabelecimentos
)
SELECT kind, contact, count(*) AS estimated_rows
FROM contacts
WHERE contact IS NOT NULL
GROUP BY kind, contact
QUALIFY count(*) * 500 >= sum(count(*)) OVER (PARTITION BY kind)
