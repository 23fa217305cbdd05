-- establishment_statistics_table: DuckDB statement of what the query returns, over views named as the input tables.
WITH
cur AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments QUALIFY row_number() OVER (PARTITION BY est_id ORDER BY updated_at DESC) = 1),
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide),
active AS (SELECT * FROM cur WHERE situacao = 'ATIVA'),
codes AS (SELECT DISTINCT * FROM (SELECT est_id, 'total' AS activity_level, NULL AS activity FROM active
  UNION ALL SELECT a.est_id, 'secao', w.cnae_secao FROM active a JOIN wide_c w ON length(a.cnae) >= 2 AND substr(a.cnae, 1, 2) = w.cnae_divisao
  UNION ALL SELECT a.est_id, 'divisao', w.cnae_divisao FROM active a JOIN wide_c w ON substr(a.cnae, 1, 2) = w.cnae_divisao
  UNION ALL SELECT a.est_id, 'grupo', w.cnae_grupo FROM active a JOIN wide_c w ON substr(a.cnae, 1, 3) = w.cnae_grupo
  UNION ALL SELECT a.est_id, 'classe', w.cnae_classe FROM active a JOIN wide_c w ON substr(a.cnae, 1, 4) = w.cnae_classe
  UNION ALL SELECT a.est_id, 'subclasse', w.cnae_subclasse FROM active a JOIN wide_c w ON substr(a.cnae, 1, 7) = w.cnae_subclasse)),
areas AS (SELECT est_id, 'municipio' AS area_level, municipio AS area FROM active UNION ALL SELECT est_id, 'uf', uf FROM active
  UNION ALL SELECT est_id, 'pais', NULL FROM active)
SELECT area_level, area, activity_level, activity, count(DISTINCT est_id) AS n_active FROM areas JOIN codes USING (est_id) GROUP BY ALL
