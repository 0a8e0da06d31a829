-- Add up each size class's share capital to the cent, with the amounts that cleaning loses.
WITH amounts AS (
    SELECT
        porte_da_empresa,
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) IS NULL AS is_lost,
        regexp_replace(trim(capital_social_da_empresa, ' '), '^R\$ *', '') AS amount,
        TRY_CAST(CASE
            WHEN regexp_full_match(amount, '-?[0-9]+([,.][0-9][0-9]?)?')
                THEN replace(amount, ',', '.')
            WHEN regexp_full_match(amount, '-?[1-9][0-9]{0,2}(\.[0-9]{3})+(,[0-9][0-9]?)?')
                THEN translate(amount, ',.', '.')
        END AS DECIMAL(18, 2)) AS capital
    FROM empresas
)
SELECT
    porte_da_empresa,
    count(capital) AS capital_count,
    sum(capital) AS total_capital,
    count(capital) FILTER (is_lost) AS recovered_count,
    sum(capital) FILTER (is_lost) AS recovered_capital
FROM amounts
GROUP BY ALL
