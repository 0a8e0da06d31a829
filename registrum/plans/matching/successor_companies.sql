-- Spot closed companies that reopen under a new number at the same address.
WITH seats AS (
    SELECT DISTINCT cnpj_basico, nome_do_socio_ou_razao_social AS name, cnpj_ou_cpf_do_socio AS document
    FROM socios
    WHERE identificador_de_socio = '2'
        AND cnpj_basico IS NOT NULL AND name IS NOT NULL AND document IS NOT NULL
),
located AS (
    SELECT * REPLACE (
        replace(cep, '-', '') AS cep,
        upper(trim(logradouro, ' ')) AS logradouro,
        upper(trim(numero, ' ')) AS numero
    )
    FROM estabelecimentos
    WHERE regexp_full_match(replace(cep, '-', ''), '[0-9]{8}')
        AND cnpj_basico IS NOT NULL AND logradouro IS NOT NULL AND numero IS NOT NULL
),
offices AS (
    SELECT
        *,
        try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d')::DATE AS opened,
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d')::DATE AS closed
    FROM located JOIN seats USING (cnpj_basico)
    WHERE identificador_matriz_filial = '1'
)
SELECT
    a.cnpj_basico AS closed_cnpj,
    b.cnpj_basico AS successor_cnpj,
    min(b.opened - a.closed)::INT AS gap_days
FROM offices a JOIN offices b USING (cep, logradouro, numero, name, document)
WHERE a.cnpj_basico <> b.cnpj_basico
    AND a.situacao_cadastral = '08' AND b.opened - a.closed BETWEEN 0 AND 365
GROUP BY ALL
