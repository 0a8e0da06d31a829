-- Flag companies with no or several head offices, or with events dated before their opening.
WITH units AS (
    SELECT
        cnpj_basico,
        cnpj_ordem,
        identificador_matriz_filial = '1' AS is_head,
        try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened,
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE AS status_day
    FROM estabelecimentos
    WHERE cnpj_basico IS NOT NULL
)
SELECT cnpj_basico, 'no_head_office' AS issue
FROM units GROUP BY cnpj_basico HAVING count(*) FILTER (is_head) = 0
UNION
SELECT cnpj_basico, 'several_head_offices'
FROM units WHERE is_head GROUP BY cnpj_basico HAVING count(DISTINCT cnpj_ordem) > 1
UNION
SELECT cnpj_basico, 'status_before_start' FROM units WHERE status_day < opened
UNION
SELECT cnpj_basico, 'partner_before_start'
FROM socios JOIN (SELECT cnpj_basico, min(opened) AS opened FROM units GROUP BY ALL) USING (cnpj_basico)
WHERE try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE < opened
