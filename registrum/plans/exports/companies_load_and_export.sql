-- Load the company files, repair the share capital and publish five file layouts.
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
    FROM empresas_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
)
SELECT
    f[1] AS cnpj_basico,
    f[2] AS razao_social_nome_empresarial,
    f[3] AS natureza_juridica,
    f[4] AS qualificacao_do_responsavel,
    TRY_CAST(replace(f[5], ',', '.') AS DOUBLE) AS capital_social_da_empresa,
    f[6] AS porte_da_empresa,
    f[7] AS ente_federativo_responsavel
FROM fields
