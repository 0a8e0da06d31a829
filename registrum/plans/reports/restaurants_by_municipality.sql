-- Count per municipality the active establishments of companies named as restaurants.
WITH restaurants AS (
    SELECT DISTINCT cnpj_basico AS restaurant
    FROM empresas
    WHERE contains(upper(razao_social_nome_empresarial), 'RESTAURANTE')
)
SELECT
    municipio,
    nome_do_municipio,
    count(restaurant) AS restaurant_rows,
    count(DISTINCT restaurant) AS companies,
    count(restaurant) / count(*) AS local_share
FROM estabelecimentos
    LEFT JOIN restaurants ON restaurant = cnpj_basico
    LEFT JOIN municipios USING (municipio)
WHERE situacao_cadastral = '02'
GROUP BY ALL
HAVING restaurant_rows > 0
