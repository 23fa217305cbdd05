-- code_quarantine: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments),
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide),
subclasses AS (SELECT DISTINCT cnae_subclasse FROM wide_c WHERE cnae_subclasse IS NOT NULL)
SELECT est_id, cnae_fiscal, cnae_secundaria, uf, municipio, porte, situacao, data_inicio, updated_at, received_at, reason FROM (
  SELECT e.*, CASE WHEN cnae_fiscal IS NULL OR cnae = '' THEN 'missing' WHEN length(cnae) <> 7 THEN 'malformed'
    WHEN cnae NOT IN (SELECT cnae_subclasse FROM subclasses) THEN 'unknown' END AS reason FROM est e) WHERE reason IS NOT NULL
