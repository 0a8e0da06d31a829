-- Report who joined, left or changed role in the companies that a later delivery covers.
WITH fields AS (
    SELECT *, [
        nullif(if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(';' || texto, ';("(?:[^"]|"")*"?|[^;]*)', 1)
    ] AS f
    FROM socios_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
),
later AS (
    SELECT f[1] AS company, f[3] AS name, f[4] AS document, min(f[5]) AS new_role
    FROM fields
    WHERE regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
        AND len(f) = 11 AND f[1] IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT
        cnpj_basico AS company,
        nome_do_socio_ou_razao_social AS name,
        cnpj_ou_cpf_do_socio AS document,
        min(qualificacao_do_socio) AS old_role
    FROM socios
    WHERE cnpj_basico IN (SELECT company FROM later)
    GROUP BY ALL
)
SELECT
    coalesce(earlier.company, later.company) AS cnpj_basico,
    coalesce(earlier.name, later.name) AS nome_do_socio_ou_razao_social,
    coalesce(earlier.document, later.document) AS cnpj_ou_cpf_do_socio,
    CASE
        WHEN earlier.company IS NULL THEN 'joined'
        WHEN later.company IS NULL THEN 'left'
        WHEN old_role IS DISTINCT FROM new_role THEN 'new_role'
    END AS change_type,
    old_role,
    new_role
FROM earlier FULL JOIN later
    ON earlier.company = later.company
    AND earlier.name IS NOT DISTINCT FROM later.name
    AND earlier.document IS NOT DISTINCT FROM later.document
WHERE change_type IS NOT NULL
