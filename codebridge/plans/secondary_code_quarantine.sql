-- secondary_code_quarantine: DuckDB statement of what the query returns, over views named as the input tables.
WITH
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide),
subclasses AS (SELECT DISTINCT cnae_subclasse FROM wide_c WHERE cnae_subclasse IS NOT NULL)
SELECT est_id, updated_at, item_pos, cnae, reason FROM (
  SELECT *, CASE WHEN length(d) <> 7 THEN 'malformed' WHEN d NOT IN (SELECT cnae_subclasse FROM subclasses) THEN 'unknown' END AS reason FROM (
    SELECT est_id, updated_at, i::INTEGER AS item_pos, regexp_replace(regexp_split_to_array(cnae_secundaria, '[\t\n\x0B\f\r\x{85}\p{Z}]*,[\t\n\x0B\f\r\x{85}\p{Z}]*')[i], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cnae, regexp_replace(regexp_replace(regexp_split_to_array(cnae_secundaria, '[\t\n\x0B\f\r\x{85}\p{Z}]*,[\t\n\x0B\f\r\x{85}\p{Z}]*')[i], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[^0-9]', '', 'g') AS d
    FROM establishments, range(1, len(regexp_split_to_array(cnae_secundaria, '[\t\n\x0B\f\r\x{85}\p{Z}]*,[\t\n\x0B\f\r\x{85}\p{Z}]*')) + 1) AS r(i) WHERE cnae_secundaria IS NOT NULL))
WHERE reason IS NOT NULL
