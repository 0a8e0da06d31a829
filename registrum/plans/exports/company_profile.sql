-- Publish one summary row per company from its record, its establishments and its partners.
WITH records AS (
    SELECT
        cnpj_basico,
        min(razao_social_nome_empresarial) AS company_name,
        max(TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE)) AS capital
    FROM empresas
    WHERE cnpj_basico IS NOT NULL
    GROUP BY ALL
),
units AS (
    SELECT
        cnpj_basico,
        count(DISTINCT cnpj_ordem) AS establishments,
        count(DISTINCT cnpj_ordem) FILTER (situacao_cadastral = '02') AS active,
        count(DISTINCT uf) AS states,
        min(try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE) AS first_start
    FROM estabelecimentos
    GROUP BY ALL
),
partners AS (
    SELECT
        cnpj_basico,
        count(DISTINCT nome_do_socio_ou_razao_social) AS names,
        max(try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE)
            AS last_partner_entry
    FROM socios
    GROUP BY ALL
)
SELECT
    records.*,
    coalesce(units.establishments, 0) AS establishments,
    coalesce(units.active, 0) AS active_establishments,
    coalesce(units.states, 0) AS states,
    first_start,
    coalesce(partners.names, 0) AS partner_names,
    last_partner_entry
FROM records LEFT JOIN units USING (cnpj_basico) LEFT JOIN partners USING (cnpj_basico)
