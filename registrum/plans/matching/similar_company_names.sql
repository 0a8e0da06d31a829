-- Find companies in one postal code with nearly the same name: possible double registrations.
WITH located AS (
    SELECT DISTINCT
        cnpj_basico,
        replace(cep, '-', '') AS code,
        split(regexp_replace(upper(trim(razao_social_nome_empresarial, ' ')), ' +', ' ', 'g'), '') AS letters
    FROM empresas JOIN estabelecimentos USING (cnpj_basico)
    WHERE identificador_matriz_filial = '1'
        AND regexp_full_match(code, '[0-9]{8}') AND trim(razao_social_nome_empresarial, ' ') <> ''
),
pairs AS (
    SELECT a.cnpj_basico AS cnpj_a, b.cnpj_basico AS cnpj_b, a.letters AS x, b.letters AS y,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM located a JOIN located b ON a.code = b.code AND a.cnpj_basico < b.cnpj_basico
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
),
compared AS (
    -- DuckDB counts edits in bytes, so each character of a pair is first mapped to one byte.
    SELECT cnpj_a, cnpj_b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN x], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN y], '')
    ) AS distance
    FROM pairs
)
SELECT cnpj_a, cnpj_b, min(distance)::INT AS distance FROM compared WHERE distance <= 2 GROUP BY ALL
