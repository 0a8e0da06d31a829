-- Name the three commonest main activities of each municipality's active establishments.
WITH counts AS (
    SELECT municipio, cnae_fiscal_principal AS cnae, count(*) AS active_rows
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND cnae IS NOT NULL
    GROUP BY ALL
)
SELECT
    municipio,
    (row_number() OVER (PARTITION BY municipio ORDER BY active_rows DESC, cnae))::INT AS place,
    nome_do_municipio,
    cnae AS cnae_fiscal_principal,
    descricao,
    active_rows,
    active_rows / sum(active_rows) OVER (PARTITION BY municipio) AS local_share
FROM counts LEFT JOIN municipios USING (municipio) LEFT JOIN cnaes USING (cnae)
QUALIFY place <= 3
