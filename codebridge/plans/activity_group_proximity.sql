-- activity_group_proximity: DuckDB statement of what the query returns, over views named as the input tables.
WITH
cur AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments QUALIFY row_number() OVER (PARTITION BY est_id ORDER BY updated_at DESC) = 1),
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide),
codes AS (SELECT est_id, cnae AS code FROM cur
  UNION ALL SELECT est_id, regexp_replace(unnest(string_split(cnae_secundaria, ',')), '[^0-9]', '', 'g') FROM cur),
held AS (SELECT DISTINCT est_id, substr(code, 1, 3) AS grupo FROM codes WHERE length(code) >= 3 AND substr(code, 1, 3) IN (SELECT cnae_grupo FROM wide_c)),
sizes AS (SELECT grupo, count(*) AS n FROM held GROUP BY grupo)
SELECT a.grupo AS grupo_a, b.grupo AS grupo_b, count(*) AS n_both, any_value(x.n) AS n_a, any_value(y.n) AS n_b,
  count(*) / greatest(any_value(x.n), any_value(y.n)) AS proximity
FROM held a JOIN held b ON a.est_id = b.est_id AND a.grupo < b.grupo JOIN sizes x ON x.grupo = a.grupo JOIN sizes y ON y.grupo = b.grupo
GROUP BY a.grupo, b.grupo
