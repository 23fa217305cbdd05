-- trade_unmapped_products: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c)
SELECT t.ncm, CASE WHEN u.ncm IS NULL THEN 'unknown' ELSE 'no_isic' END AS reason, t.n_rows, t.vl_fob_total
FROM (SELECT CASE WHEN length(co_ncm) < 8 THEN lpad(co_ncm, 8, '0') ELSE co_ncm END AS ncm, count(*) AS n_rows, sum(vl_fob)::BIGINT AS vl_fob_total FROM trade_flows GROUP BY 1) t
LEFT JOIN (SELECT ncm, bool_or(isic IS NOT NULL) AS usable FROM ncm_map WHERE ncm IS NOT NULL GROUP BY ncm) u ON t.ncm = u.ncm
WHERE u.ncm IS NULL OR NOT u.usable
