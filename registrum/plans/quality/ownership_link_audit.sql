-- Flag corporate partners that are malformed, the company itself, unknown or not trading.
WITH links AS (
    SELECT DISTINCT
        cnpj_basico,
        cnpj_ou_cpf_do_socio,
        if(regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}'), cnpj_ou_cpf_do_socio[1:8], NULL) AS owner
    FROM socios
    WHERE identificador_de_socio = '1' AND cnpj_basico IS NOT NULL
)
SELECT cnpj_basico, cnpj_ou_cpf_do_socio, CASE
    WHEN owner IS NULL THEN 'malformed_number'
    WHEN owner = cnpj_basico THEN 'owns_itself'
    WHEN NOT EXISTS (SELECT 1 FROM empresas WHERE empresas.cnpj_basico = owner) THEN 'unknown_owner'
    WHEN NOT EXISTS (
        SELECT 1 FROM estabelecimentos
        WHERE estabelecimentos.cnpj_basico = owner AND situacao_cadastral = '02'
    ) THEN 'owner_not_trading'
END AS issue
FROM links
WHERE issue IS NOT NULL
