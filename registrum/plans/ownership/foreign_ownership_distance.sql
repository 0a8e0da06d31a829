-- Find every company with a foreign partner above it, by country and holding layers.
WITH RECURSIVE links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[1:8] AS owner, cnpj_basico AS owned
    FROM socios
    WHERE identificador_de_socio = '1'
        AND cnpj_basico IS NOT NULL AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
),
routes AS (
    SELECT DISTINCT pais, [cnpj_basico] AS route
    FROM socios
    WHERE identificador_de_socio = '3' AND cnpj_basico IS NOT NULL
    UNION ALL
    SELECT pais, list_append(route, owned)
    FROM routes JOIN links ON owner = route[-1]
    WHERE NOT list_contains(route, owned)
)
SELECT route[-1] AS cnpj_basico, pais, (min(len(route)) - 1)::INT AS layers FROM routes GROUP BY ALL
