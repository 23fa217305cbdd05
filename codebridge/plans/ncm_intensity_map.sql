-- ncm_intensity_map: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ncm_c AS (SELECT CASE WHEN nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_ncm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_ncm, CASE WHEN nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(no_ncm_por, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS no_ncm_por, CASE WHEN nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') = 'NA' THEN NULL ELSE nullif(regexp_replace(co_isic_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS co_isic_classe FROM ncm_list),
ncm_map AS (SELECT co_ncm AS ncm, no_ncm_por AS ncm_descr, co_isic_classe AS isic FROM ncm_c),
product_classes AS (SELECT DISTINCT ncm, isic FROM ncm_map),
ocde_c AS (SELECT nullif(regexp_replace(isic, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS isic, nullif(regexp_replace(ocde_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS ocde_class FROM ocde_sheet),
ocde_d AS (SELECT DISTINCT isic, ocde_class FROM ocde_c),
product_intensity AS (
  SELECT pc.ncm, pc.isic, o.ocde_class
  FROM product_classes pc
  LEFT JOIN ocde_d o ON o.isic = CASE
      WHEN EXISTS (SELECT 1 FROM ocde_d x WHERE x.isic = substr(pc.isic, 1, 3)) THEN substr(pc.isic, 1, 3)
      WHEN EXISTS (SELECT 1 FROM ocde_d x WHERE x.isic = substr(pc.isic, 1, 2)) THEN substr(pc.isic, 1, 2)
    END)
SELECT ncm, isic, ocde_class FROM product_intensity
