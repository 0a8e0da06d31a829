-- Count the missing values in every column of the cleaned partner table.
WITH cleaned AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(data_de_entrada_sociedade, '^[0-9]{8}$'), '%Y%m%d')::DATE
            AS data_de_entrada_sociedade
    )
    FROM socios
)
SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM cleaned
