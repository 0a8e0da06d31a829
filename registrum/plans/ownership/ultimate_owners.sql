-- Trace the people behind each owned company through any number of holding companies.
WITH RECURSIVE seats AS (
    SELECT DISTINCT cnpj_basico, nome_do_socio_ou_razao_social AS name, cnpj_ou_cpf_do_socio AS document
    FROM socios
    WHERE identificador_de_socio = '2'
        AND cnpj_basico IS NOT NULL AND name IS NOT NULL AND document IS NOT NULL
),
links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[1:8] AS owner, cnpj_basico AS owned
    FROM socios
    WHERE identificador_de_socio = '1'
        AND cnpj_basico IS NOT NULL AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
),
routes AS (
    SELECT DISTINCT owned AS company, [owned] AS route FROM links
    UNION ALL
    SELECT company, list_append(route, owner)
    FROM routes JOIN links ON owned = route[-1]
    WHERE NOT list_contains(route, owner)
)
SELECT
    company AS cnpj_basico,
    name AS nome_do_socio_ou_razao_social,
    document AS cnpj_ou_cpf_do_socio,
    (min(len(route)) - 1)::INT AS depth
FROM routes JOIN seats ON seats.cnpj_basico = route[-1]
GROUP BY company, name, document
