-- Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more.
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS own, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT own, string_agg(word, ' ') OVER (
        PARTITION BY own ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT own, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
    SELECT own, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (own)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.own AS one, b.own AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.own <> b.own
        GROUP BY ALL
    )
    JOIN sizes a ON a.own = one
    JOIN sizes b ON b.own = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached (own, id) AS (
    SELECT own, doc_id FROM sizes
    UNION
    SELECT other, id FROM reached JOIN links ON own = one
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(id) FROM reached WHERE reached.own = sizes.own) AS component_id,
    (SELECT count(*) FROM links WHERE one = sizes.own) AS n_links
FROM sizes
