-- Find companies that, directly or through others, own themselves.
WITH RECURSIVE links AS (
    SELECT DISTINCT cnpj_ou_cpf_do_socio[1:8] AS owner, cnpj_basico AS owned
    FROM socios
    WHERE identificador_de_socio = '1'
        AND cnpj_basico IS NOT NULL AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')
),
above AS (
    SELECT owner, owned FROM links
    UNION
    SELECT above.owner, links.owned FROM above JOIN links ON links.owner = above.owned
)
SELECT up.owned AS cnpj_basico, min(up.owner) AS ring_id, count(*) AS ring_size
FROM above up JOIN above down ON up.owner = down.owned AND up.owned = down.owner
GROUP BY ALL
