-- scnt_row_check: DuckDB statement of what the query returns, over views named as the input tables.
WITH
scnt_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4 FROM scnt_sheet),
scnt_body AS (SELECT s.* FROM scnt_c s JOIN (SELECT _file, max(_row) AS last_row FROM scnt_c GROUP BY _file) l ON s._file = l._file WHERE s._row > 3 AND s._row <= l.last_row - 2)
SELECT _file, _row, CASE WHEN c1 IS NULL THEN 'no_codes' ELSE 'no_activity' END AS reason FROM scnt_body WHERE c1 IS NULL OR c2 IS NULL
