-- hot_code_share: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments)
SELECT cnae, share_approx FROM (SELECT cnae, count(*) / sum(count(*)) OVER () AS share_approx FROM est GROUP BY cnae) WHERE share_approx >= 0.01
