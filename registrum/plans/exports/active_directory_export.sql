-- Publish a readable directory of active establishments with one folder per state.
WITH names AS (
    SELECT cnpj_basico, min(razao_social_nome_empresarial) AS company_name FROM empresas GROUP BY ALL
)
SELECT
    cnpj_basico || '/' || cnpj_ordem || '-' || cnpj_dv AS cnpj,
    company_name,
    CASE WHEN regexp_full_match(uf, '[A-Za-z]{2}') THEN upper(uf) END AS uf,
    nome_do_municipio,
    descricao AS activity,
    nullif(regexp_extract(lower(trim(correio_eletronico, ' ')), '^[^ @]+@[^ @]*\.[^ @]*$'), '') AS email
FROM estabelecimentos
    LEFT JOIN names USING (cnpj_basico)
    LEFT JOIN municipios USING (municipio)
    LEFT JOIN cnaes ON cnae = cnae_fiscal_principal
WHERE situacao_cadastral = '02'
