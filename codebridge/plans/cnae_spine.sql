-- cnae_spine: DuckDB statement of what the query returns, over views named as the input tables.
WITH
long_c AS (SELECT nullif(regexp_replace(cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae, nullif(regexp_replace(descr_cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS descr_cnae FROM cnae_long),
spine AS (SELECT regexp_replace(cnae, '[^0-9]', '', 'g') AS cnae, array_to_string(list_transform(string_split(regexp_replace(lower(descr_cnae), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr FROM long_c)
SELECT cnae, cnae_descr FROM spine
