-- establishment_code_levels: DuckDB statement of what the query returns, over views named as the input tables.
WITH
est AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments)
SELECT est_id, updated_at, cnae, CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END AS cnae_divisao, CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END AS cnae_grupo, CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END AS cnae_classe, CASE WHEN length(cnae) >= 7 THEN substr(cnae, 1, 7) END AS cnae_subclasse FROM est
