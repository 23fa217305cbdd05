-- ocde_sheet_check: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ocde_c AS (SELECT nullif(regexp_replace(isic, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS isic, nullif(regexp_replace(ocde_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS ocde_class FROM ocde_sheet)
SELECT isic, ocde_class, reason FROM (
  SELECT o.*, CASE
      WHEN NOT coalesce(regexp_full_match(isic, '[0-9]{1,4}'), false) THEN 'isic'
      WHEN NOT coalesce(ocde_class IN ('Alta', 'Média Alta', 'Média', 'Média Baixa'), false) THEN 'class'
      WHEN EXISTS (SELECT 1 FROM ocde_c x WHERE x.isic = o.isic AND x.ocde_class IS DISTINCT FROM o.ocde_class) THEN 'conflict'
    END AS reason
  FROM ocde_c o) WHERE reason IS NOT NULL
