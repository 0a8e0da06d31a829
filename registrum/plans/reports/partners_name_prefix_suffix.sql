-- Find the partners whose name starts with LORENA and ends with DIAS.
SELECT nome_do_socio_ou_razao_social
FROM socios
WHERE nome_do_socio_ou_razao_social LIKE 'LORENA%DIAS'
