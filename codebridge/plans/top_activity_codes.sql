-- top_activity_codes: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments)
SELECT (row_number() OVER (ORDER BY n_rows DESC, cnae))::INTEGER AS rank, cnae, n_rows FROM (SELECT cnae, count(*) AS n_rows FROM est WHERE regexp_full_match(cnae, '[0-9]{7}') GROUP BY cnae) QUALIFY rank <= 20
