-- Merge a later CSV delivery into the company table and store the result.
WITH companies AS (
    SELECT * REPLACE (
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital_social_da_empresa
    )
    FROM empresas
),
fields AS (
    SELECT *, [
        nullif(if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(';' || texto, ';("(?:[^"]|"")*"?|[^;]*)', 1)
    ] AS f
    FROM empresas_csv
    WHERE arquivo LIKE '%.csv' AND trim(texto, ' ') <> ''
),
delivered AS (
    SELECT
        f[1] AS cnpj_basico,
        f[2] AS razao_social_nome_empresarial,
        f[3] AS natureza_juridica,
        f[4] AS qualificacao_do_responsavel,
        TRY_CAST(replace(f[5], ',', '.') AS DOUBLE) AS capital_social_da_empresa,
        f[6] AS porte_da_empresa,
        f[7] AS ente_federativo_responsavel
    FROM fields
    WHERE regexp_full_match(';' || texto, '(;("([^"]|"")*"|[^";]*))+')
        AND len(f) = 7 AND f[1] IS NOT NULL
    QUALIFY linha_id = max(linha_id) OVER (PARTITION BY f[1])
)
SELECT *, 'kept' AS origin FROM companies ANTI JOIN delivered USING (cnpj_basico)
UNION ALL
SELECT *, 'updated' FROM delivered SEMI JOIN companies USING (cnpj_basico)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN companies USING (cnpj_basico)
