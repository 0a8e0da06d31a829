-- Count, for each field, the establishments in which the feed fills, clears or alters it.
WITH latest AS (
    SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) * EXCLUDE (alteracao_id, alterado_em, publicado_em)
    FROM alteracoes
    ORDER BY alterado_em DESC, alteracao_id DESC
),
surviving AS (
    SELECT * EXCLUDE (operacao) FROM latest WHERE operacao <> 'D'
),
stored AS (
    SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) *
    FROM estabelecimentos
    ORDER BY
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE DESC NULLS LAST,
        COLUMNS(*) DESC NULLS LAST
),
old_cells AS (
    SELECT * FROM stored
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (cnpj_basico, cnpj_ordem))))
),
new_cells AS (
    SELECT * FROM surviving
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (cnpj_basico, cnpj_ordem))))
),
cells AS (
    SELECT * FROM old_cells JOIN new_cells USING (cnpj_basico, cnpj_ordem, column_name)
)
SELECT
    column_name,
    count(cnpj_basico) AS compared,
    count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS filled,
    count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS cleared,
    count(*) FILTER (old_value <> new_value) AS altered
FROM information_schema.columns LEFT JOIN cells USING (column_name)
WHERE table_name = 'estabelecimentos' AND column_name NOT IN ('cnpj_basico', 'cnpj_ordem')
GROUP BY column_name
