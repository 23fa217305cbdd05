-- hierarchy_prefix_check: DuckDB statement of what the query returns, over views named as the input tables.
WITH
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide)
SELECT cnae_secao, cnae_divisao, cnae_grupo, cnae_classe, cnae_subclasse, reason FROM (
  SELECT w.*, CASE
      WHEN NOT coalesce(regexp_full_match(cnae_divisao, '[0-9]{2}'), false) THEN 'divisao'
      WHEN NOT coalesce(regexp_full_match(cnae_grupo, '[0-9]{3}') AND starts_with(cnae_grupo, cnae_divisao), false) THEN 'grupo'
      WHEN NOT coalesce(regexp_full_match(cnae_classe, '[0-9]{4}') AND starts_with(cnae_classe, cnae_grupo), false) THEN 'classe'
      WHEN NOT coalesce(regexp_full_match(cnae_subclasse, '[0-9]{7}') AND starts_with(cnae_subclasse, cnae_classe), false) THEN 'subclasse'
      WHEN EXISTS (SELECT 1 FROM wide_c o WHERE o.cnae_divisao IS NOT DISTINCT FROM w.cnae_divisao AND o.cnae_secao IS DISTINCT FROM w.cnae_secao) THEN 'secao'
    END AS reason
  FROM wide_c w) WHERE reason IS NOT NULL
