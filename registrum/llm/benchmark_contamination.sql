-- Report for every document the words and benchmark items that it shares verbatim.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS own, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
starts AS (
    SELECT *, list(word) OVER (
        PARTITION BY own ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT own, is_item, id, least(len(words), 10) AS width,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
),
windows AS (SELECT * FROM starts WHERE is_item AND len(ahead) = width),
phrases AS (
    SELECT own, place, ahead[1:widths.width] AS ahead
    FROM starts, (SELECT DISTINCT width FROM windows) widths
    WHERE NOT is_item AND len(ahead) >= widths.width
),
matches AS (
    SELECT phrases.own, phrases.place, windows.own AS item, windows.id::VARCHAR AS item_id, width,
        phrases.place - windows.place AS shift,
        phrases.place - row_number() OVER (
            PARTITION BY phrases.own, item, shift ORDER BY phrases.place
        ) AS run
    FROM phrases JOIN windows USING (ahead)
),
hits AS (
    SELECT own, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT own, item_id, unnest(range(place, place + width)) AS hit FROM matches)
    GROUP BY own
),
longest AS (
    SELECT own, max(length) AS length
    FROM (SELECT own, count(*) + width - 1 AS length FROM matches GROUP BY own, item, shift, run, width)
    GROUP BY own
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated,
    coalesce(length, 0) AS longest_match
FROM split LEFT JOIN hits USING (own) LEFT JOIN longest USING (own)
WHERE NOT is_item
