-- trade_by_isic_division: DuckDB statement of what the query returns, over views named as the input tables.
WITH
trade_d AS (SELECT *, CASE WHEN length(co_ncm) < 8 THEN lpad(co_ncm, 8, '0') ELSE co_ncm END AS ncm FROM (SELECT DISTINCT * FROM trade_flows)),
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c),
product_classes AS (SELECT DISTINCT ncm, isic FROM ncm_map)
SELECT t.co_ano, t.fluxo, substr(p.isic, 1, 2) AS isic_divisao, sum(t.vl_fob)::BIGINT AS vl_fob_total, count(*) AS n_rows FROM trade_d t LEFT JOIN product_classes p ON t.ncm = p.ncm GROUP BY 1, 2, 3
