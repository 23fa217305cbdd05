-- trade_by_municipality: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c),
isic_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4, nullif(regexp_replace(c5, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c5, nullif(regexp_replace(c6, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c6 FROM isic_sheet),
pairs0 AS (SELECT regexp_replace(c3, '[^0-9]', '', 'g') AS cnae, c1 AS isic, array_to_string(list_transform(string_split(regexp_replace(lower(c2), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS isic_descr, array_to_string(list_transform(string_split(regexp_replace(lower(c5), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr, c6 AS isic_obs FROM isic_c WHERE _row > 54),
pairs AS (SELECT nullif(cnae, '') AS cnae, CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END AS cnae_divisao, CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END AS cnae_grupo, CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END AS cnae_classe, nullif(cnae_descr, '') AS cnae_descr, isic, CASE WHEN length(isic) >= 2 THEN substr(isic, 1, 2) END AS isic_divisao, CASE WHEN length(isic) >= 3 THEN substr(isic, 1, 3) END AS isic_grupo, CASE WHEN length(isic) >= 4 THEN substr(isic, 1, 4) END AS isic_classe, nullif(isic_descr, '') AS isic_descr, isic_obs FROM pairs0 WHERE isic IS NOT NULL AND NOT regexp_matches(isic, '^[A-Z]$')),
flows AS (SELECT *, row_number() OVER () AS id, CASE WHEN length(co_ncm) < 8 THEN lpad(co_ncm, 8, '0') ELSE co_ncm END AS ncm FROM (SELECT DISTINCT * FROM trade_flows)),
cur AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments QUALIFY row_number() OVER (PARTITION BY est_id ORDER BY updated_at DESC) = 1),
makes AS (SELECT DISTINCT c.est_id, c.uf, c.municipio, p.isic FROM cur c JOIN pairs p ON length(c.cnae) >= 5 AND substr(c.cnae, 1, 5) = p.cnae WHERE c.situacao = 'ATIVA'),
makers AS (SELECT DISTINCT f.id, m.est_id, m.municipio FROM flows f JOIN ncm_map n ON f.ncm = n.ncm JOIN makes m ON m.isic = n.isic AND m.uf = f.sg_uf_ncm),
shares AS (SELECT id, municipio, 1 / count(*) OVER (PARTITION BY id) AS part FROM makers)
SELECT f.co_ano, f.fluxo, f.sg_uf_ncm AS uf, s.municipio, sum(f.vl_fob * coalesce(s.part, 1)) AS vl_fob_total FROM flows f LEFT JOIN shares s ON f.id = s.id GROUP BY ALL
