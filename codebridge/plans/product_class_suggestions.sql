-- product_class_suggestions: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c),
known AS (SELECT DISTINCT ncm, isic FROM ncm_map WHERE ncm IS NOT NULL AND isic IS NOT NULL),
unmapped AS (SELECT CASE WHEN length(co_ncm) < 8 THEN lpad(co_ncm, 8, '0') ELSE co_ncm END AS ncm, sum(vl_fob)::BIGINT AS vl_fob_total FROM trade_flows GROUP BY 1
  HAVING ncm NOT IN (SELECT ncm FROM known)),
nearest AS (SELECT u.*, (SELECT max(n) FROM unnest([6, 4, 2]) AS l(n) WHERE EXISTS (FROM known k WHERE starts_with(k.ncm, substr(u.ncm, 1, n)))) AS prefix_len FROM unmapped u),
votes AS (SELECT s.ncm, k.isic, count(*) AS n FROM nearest s JOIN known k ON starts_with(k.ncm, substr(s.ncm, 1, s.prefix_len)) GROUP BY ALL)
SELECT s.ncm, s.vl_fob_total, s.prefix_len::INTEGER AS prefix_len, (SELECT isic FROM votes v WHERE v.ncm = s.ncm ORDER BY n DESC, isic LIMIT 1) AS isic,
  coalesce((SELECT sum(n) FROM votes v WHERE v.ncm = s.ncm), 0)::BIGINT AS n_pairs, coalesce((SELECT max(n) FROM votes v WHERE v.ncm = s.ncm), 0) AS n_agree
FROM nearest s
