-- Bring the stored establishment table up to date from the feed, batch by batch.
WITH latest AS (
    SELECT * FROM alteracoes
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem ORDER BY alterado_em DESC, alteracao_id DESC
    ) = 1
),
updated AS (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM estabelecimentos ANTI JOIN latest USING (cnpj_basico, cnpj_ordem)
    UNION ALL
    SELECT * EXCLUDE (alteracao_id, operacao, alterado_em, publicado_em), alteracao_id
    FROM latest
    WHERE operacao <> 'D'
)
SELECT * REPLACE (
    try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_situacao_cadastral,
    try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_de_inicio_atividade,
    try_strptime(regexp_extract(data_da_situacao_especial, '^[0-9]{8}$'), '%Y%m%d')::DATE
        AS data_da_situacao_especial
)
FROM updated
