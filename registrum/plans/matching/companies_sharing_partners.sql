-- Find pairs of companies that have two or more individual partners in common.
WITH seats AS (
    SELECT DISTINCT cnpj_basico, nome_do_socio_ou_razao_social AS name, cnpj_ou_cpf_do_socio AS document
    FROM socios
    WHERE identificador_de_socio = '2'
        AND cnpj_basico IS NOT NULL AND name IS NOT NULL AND document IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS persons FROM seats
)
SELECT
    a.cnpj_basico AS cnpj_a,
    b.cnpj_basico AS cnpj_b,
    count(*) AS shared_partners,
    count(*) / (a.persons + b.persons - count(*)) AS overlap
FROM sized a JOIN sized b USING (name, document)
WHERE a.cnpj_basico < b.cnpj_basico
GROUP BY cnpj_a, cnpj_b, a.persons, b.persons
HAVING count(*) >= 2
