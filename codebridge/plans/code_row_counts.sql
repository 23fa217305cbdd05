-- code_row_counts: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments)
SELECT est_id, updated_at, cnae, count(*) OVER (PARTITION BY cnae) AS n_same_code FROM est
