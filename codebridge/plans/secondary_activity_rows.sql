-- secondary_activity_rows: DuckDB statement of what the query returns, over views named as the input tables.
SELECT est_id, updated_at, NULL::INTEGER AS item_pos, NULL::VARCHAR AS cnae FROM establishments WHERE cnae_secundaria IS NULL
UNION ALL
SELECT est_id, updated_at, i::INTEGER AS item_pos, regexp_replace(regexp_split_to_array(cnae_secundaria, '[\t\n\x0B\f\r\x{85}\p{Z}]*,[\t\n\x0B\f\r\x{85}\p{Z}]*')[i], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cnae
FROM establishments, range(1, len(regexp_split_to_array(cnae_secundaria, '[\t\n\x0B\f\r\x{85}\p{Z}]*,[\t\n\x0B\f\r\x{85}\p{Z}]*')) + 1) AS r(i) WHERE cnae_secundaria IS NOT NULL
