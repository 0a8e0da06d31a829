-- Load the partner files, convert the entry date and publish four file layouts.
WITH fields AS (
    SELECT *, [
        nullif(CASE
            WHEN field[1] <> '"' THEN field
            WHEN regexp_full_match(field, '"([^"]|"")*"?')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            -- With text after its closing quote, a field keeps its quotes.
            ELSE '"' || replace(field[2:], '""', '"')
        END, '')
        FOR field IN regexp_extract_all(';' || texto, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS f
    FROM socios_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
)
SELECT
    f[1] AS cnpj_basico,
    f[2] AS identificador_de_socio,
    f[3] AS nome_do_socio_ou_razao_social,
    f[4] AS cnpj_ou_cpf_do_socio,
    f[5] AS qualificacao_do_socio,
    try_strptime(regexp_extract(f[6], '^[0-9]{8}$'), '%Y%m%d')::DATE AS data_de_entrada_sociedade,
    f[7] AS pais,
    f[8] AS representante_legal,
    f[9] AS nome_do_representante,
    f[10] AS qualificacao_do_representante_legal,
    f[11] AS faixa_etaria
FROM fields
