-- sheet_body_rows: DuckDB statement of what the query returns, over views named as the input tables.
SELECT s.* FROM scnt_sheet s JOIN (SELECT _file, max(_row) AS last_row FROM scnt_sheet GROUP BY _file) l ON s._file = l._file WHERE s._row > 3 AND s._row <= l.last_row - 2
