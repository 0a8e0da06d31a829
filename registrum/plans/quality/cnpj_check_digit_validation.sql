-- List the establishments whose registration number is malformed or fails its check digits.
WITH numbers AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, CASE
        WHEN regexp_full_match(cnpj_basico || '/' || cnpj_ordem || '-' || cnpj_dv, '[0-9]{8}/[0-9]{4,}-[0-9]{2}')
        THEN cnpj_basico || cnpj_ordem
    END AS digits
    FROM estabelecimentos
),
first_digit AS (
    SELECT
        *,
        list_sum([digit::INT * ((place - 1) % 8 + 2) FOR digit, place IN split(reverse(digits), '')]) % 11 AS r1,
        if(r1 < 2, 0, 11 - r1)::VARCHAR AS d1
    FROM numbers
),
second_digit AS (
    SELECT
        *,
        list_sum([digit::INT * ((place - 1) % 8 + 2) FOR digit, place IN split(reverse(digits || d1), '')]) % 11 AS r2,
        if(r2 < 2, 0, 11 - r2)::VARCHAR AS d2
    FROM first_digit
)
SELECT
    cnpj_basico,
    cnpj_ordem,
    cnpj_dv,
    d1 || d2 AS expected_dv,
    if(digits IS NULL, 'malformed', 'wrong_digits') AS reason
FROM second_digit
WHERE digits IS NULL OR d1 || d2 <> cnpj_dv
