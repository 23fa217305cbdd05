-- cnae_isic_cardinality: DuckDB statement of what the query returns, over views named as the input tables.
WITH
isic_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4, nullif(regexp_replace(c5, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c5, nullif(regexp_replace(c6, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c6 FROM isic_sheet),
pairs0 AS (SELECT regexp_replace(c3, '[^0-9]', '', 'g') AS cnae, c1 AS isic, array_to_string(list_transform(string_split(regexp_replace(lower(c2), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS isic_descr, array_to_string(list_transform(string_split(regexp_replace(lower(c5), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr, c6 AS isic_obs FROM isic_c WHERE _row > 54),
pairs AS (SELECT nullif(cnae, '') AS cnae, CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END AS cnae_divisao, CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END AS cnae_grupo, CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END AS cnae_classe, nullif(cnae_descr, '') AS cnae_descr, isic, CASE WHEN length(isic) >= 2 THEN substr(isic, 1, 2) END AS isic_divisao, CASE WHEN length(isic) >= 3 THEN substr(isic, 1, 3) END AS isic_grupo, CASE WHEN length(isic) >= 4 THEN substr(isic, 1, 4) END AS isic_classe, nullif(isic_descr, '') AS isic_descr, isic_obs FROM pairs0 WHERE isic IS NOT NULL AND NOT regexp_matches(isic, '^[A-Z]$'))
SELECT cnae, isic, n_isic_por_cnae, n_cnae_por_isic, CASE WHEN n_cnae_por_isic = 1 AND n_isic_por_cnae = 1 THEN '1:1' WHEN n_cnae_por_isic > 1 AND n_isic_por_cnae = 1 THEN '1:n' WHEN n_cnae_por_isic = 1 AND n_isic_por_cnae > 1 THEN 'n:1' ELSE 'n:n' END AS cardinalidade FROM (SELECT cnae, isic, count(*) OVER (PARTITION BY cnae) AS n_isic_por_cnae, count(*) OVER (PARTITION BY isic) AS n_cnae_por_isic FROM pairs)
