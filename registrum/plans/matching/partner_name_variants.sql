-- Find people registered under several spellings of one name, and pick the commonest.
WITH spelled AS (
    SELECT cnpj_ou_cpf_do_socio, nome_do_socio_ou_razao_social AS name, count(*) AS n
    FROM socios
    WHERE identificador_de_socio = '2' AND cnpj_ou_cpf_do_socio IS NOT NULL
    GROUP BY ALL
)
SELECT
    cnpj_ou_cpf_do_socio,
    regexp_replace(strip_accents(upper(name)), '[^A-Z]', '', 'g') AS name_key,
    count(*) AS spellings,
    sum(n)::BIGINT AS row_count,
    first(name ORDER BY n DESC, name) AS preferred_name
FROM spelled
GROUP BY 1, 2
HAVING count(*) > 1 AND name_key <> ''
