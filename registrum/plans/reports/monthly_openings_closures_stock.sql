-- Track openings, closures and the running number of unclosed establishments by state and month.
WITH dated AS (
    SELECT
        *,
        try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened,
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE AS closed
    FROM estabelecimentos
),
happenings AS (
    SELECT uf, opened AS happened, true AS opens FROM dated WHERE opened IS NOT NULL
    UNION ALL
    SELECT uf, closed, false FROM dated WHERE situacao_cadastral = '08' AND closed >= opened
),
monthly AS (
    SELECT
        uf,
        (year(happened) * 100 + month(happened))::INT AS year_month,
        count(*) FILTER (opens) AS openings,
        count(*) FILTER (NOT opens) AS closures
    FROM happenings
    GROUP BY ALL
)
SELECT *, (sum(openings - closures) OVER (PARTITION BY uf ORDER BY year_month))::BIGINT AS stock
FROM monthly
