-- bridged_crosswalk: DuckDB statement of what the query returns, over views named as the input tables.
WITH
long_c AS (SELECT nullif(regexp_replace(cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae, nullif(regexp_replace(descr_cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS descr_cnae FROM cnae_long),
spine AS (SELECT regexp_replace(cnae, '[^0-9]', '', 'g') AS cnae, array_to_string(list_transform(string_split(regexp_replace(lower(descr_cnae), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr FROM long_c),
isic_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4, nullif(regexp_replace(c5, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c5, nullif(regexp_replace(c6, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c6 FROM isic_sheet),
pairs0 AS (SELECT regexp_replace(c3, '[^0-9]', '', 'g') AS cnae, c1 AS isic, array_to_string(list_transform(string_split(regexp_replace(lower(c2), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS isic_descr, array_to_string(list_transform(string_split(regexp_replace(lower(c5), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr, c6 AS isic_obs FROM isic_c WHERE _row > 54),
pairs AS (SELECT nullif(cnae, '') AS cnae, CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END AS cnae_divisao, CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END AS cnae_grupo, CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END AS cnae_classe, nullif(cnae_descr, '') AS cnae_descr, isic, CASE WHEN length(isic) >= 2 THEN substr(isic, 1, 2) END AS isic_divisao, CASE WHEN length(isic) >= 3 THEN substr(isic, 1, 3) END AS isic_grupo, CASE WHEN length(isic) >= 4 THEN substr(isic, 1, 4) END AS isic_classe, nullif(isic_descr, '') AS isic_descr, isic_obs FROM pairs0 WHERE isic IS NOT NULL AND NOT regexp_matches(isic, '^[A-Z]$')),
scnt_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4 FROM scnt_sheet),
scnt_body AS (SELECT s.* FROM scnt_c s JOIN (SELECT _file, max(_row) AS last_row FROM scnt_c GROUP BY _file) l ON s._file = l._file WHERE s._row > 3 AND s._row <= l.last_row - 2),
scnt_items AS (SELECT regexp_replace(item, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cnae, c2 AS scnt_ativ, c3 AS scnt_ativ_descr FROM scnt_body, unnest(CASE WHEN c1 IS NULL THEN [NULL::VARCHAR] ELSE regexp_split_to_array(replace(c1, '*', ''), '[\t\n\x0B\f\r\x{85}\p{Z}]*\+[\t\n\x0B\f\r\x{85}\p{Z}]*') END) AS u(item)),
scnt_rows AS (SELECT cnae, CASE WHEN length(cnae) = 2 THEN cnae END AS cnae_divisao, CASE WHEN length(cnae) = 3 THEN cnae END AS cnae_grupo, CASE WHEN length(cnae) = 4 THEN cnae END AS cnae_classe, scnt_ativ, scnt_ativ_descr, CASE WHEN cnae IN ('85', '86', '87') THEN 'Cnae está decomposta em mais de uma atividade do SCN segundo a unidade produtiva pública/privada' ELSE '' END AS scnt_ativ_obs FROM scnt_items),
bridge AS (SELECT DISTINCT regexp_replace(cnae_20, '[^0-9]', '', 'g') AS cnae_20, regexp_replace(cnae_23, '[^0-9]', '', 'g') AS cnae_23 FROM cnae_bridge WHERE regexp_matches(cnae_20, '[0-9]') AND regexp_matches(cnae_23, '[0-9]'))
SELECT DISTINCT s.cnae, b.cnae_20, p.isic, a.scnt_ativ
FROM (SELECT DISTINCT cnae FROM spine WHERE length(cnae) = 5) s
LEFT JOIN bridge b ON b.cnae_23 = s.cnae
LEFT JOIN pairs p ON p.cnae = b.cnae_20
LEFT JOIN scnt_rows a ON a.cnae = CASE WHEN substr(b.cnae_20, 1, 4) IN (SELECT cnae FROM scnt_rows) THEN substr(b.cnae_20, 1, 4) WHEN substr(b.cnae_20, 1, 3) IN (SELECT cnae FROM scnt_rows) THEN substr(b.cnae_20, 1, 3) WHEN substr(b.cnae_20, 1, 2) IN (SELECT cnae FROM scnt_rows) THEN substr(b.cnae_20, 1, 2) END
