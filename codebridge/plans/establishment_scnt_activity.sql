-- establishment_scnt_activity: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments),
scnt_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4 FROM scnt_sheet),
scnt_body AS (SELECT s.* FROM scnt_c s JOIN (SELECT _file, max(_row) AS last_row FROM scnt_c GROUP BY _file) l ON s._file = l._file WHERE s._row > 3 AND s._row <= l.last_row - 2),
scnt_items AS (SELECT regexp_replace(item, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cnae, c2 AS scnt_ativ, c3 AS scnt_ativ_descr FROM scnt_body, unnest(CASE WHEN c1 IS NULL THEN [NULL::VARCHAR] ELSE regexp_split_to_array(replace(c1, '*', ''), '[\t\n\x0B\f\r\x{85}\p{Z}]*\+[\t\n\x0B\f\r\x{85}\p{Z}]*') END) AS u(item)),
scnt_rows AS (SELECT cnae, CASE WHEN length(cnae) = 2 THEN cnae END AS cnae_divisao, CASE WHEN length(cnae) = 3 THEN cnae END AS cnae_grupo, CASE WHEN length(cnae) = 4 THEN cnae END AS cnae_classe, scnt_ativ, scnt_ativ_descr, CASE WHEN cnae IN ('85', '86', '87') THEN 'Cnae está decomposta em mais de uma atividade do SCN segundo a unidade produtiva pública/privada' ELSE '' END AS scnt_ativ_obs FROM scnt_items),
scnt_codes AS (SELECT DISTINCT cnae FROM scnt_rows WHERE cnae IS NOT NULL),
est_scnt AS (SELECT k.*, r.scnt_ativ, r.scnt_ativ_obs FROM (SELECT e.*, CASE WHEN CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END IN (SELECT cnae FROM scnt_codes) THEN 'classe'
      WHEN CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END IN (SELECT cnae FROM scnt_codes) THEN 'grupo'
      WHEN CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END IN (SELECT cnae FROM scnt_codes) THEN 'divisao' END AS scnt_level, CASE WHEN CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END IN (SELECT cnae FROM scnt_codes) THEN CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END
      WHEN CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END IN (SELECT cnae FROM scnt_codes) THEN CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END
      WHEN CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END IN (SELECT cnae FROM scnt_codes) THEN CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END END AS match_key FROM est e) k
  LEFT JOIN scnt_rows r ON k.match_key = r.cnae)
SELECT est_id, updated_at, scnt_level, scnt_ativ, scnt_ativ_obs FROM est_scnt
