-- ncm_isic_cardinality: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c)
SELECT ncm, isic, n_isic_por_ncm, n_ncm_por_isic, CASE WHEN n_ncm_por_isic = 1 AND n_isic_por_ncm = 1 THEN '1:1' WHEN n_ncm_por_isic > 1 AND n_isic_por_ncm = 1 THEN '1:n' WHEN n_ncm_por_isic = 1 AND n_isic_por_ncm > 1 THEN 'n:1' ELSE 'n:n' END AS cardinalidade FROM (SELECT ncm, isic, count(*) OVER (PARTITION BY ncm) AS n_isic_por_ncm, count(*) OVER (PARTITION BY isic) AS n_ncm_por_isic FROM ncm_map)
