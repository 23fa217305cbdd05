-- establishment_current_state: DuckDB statement of what the query returns, over views named as the input tables.
WITH
cur AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments QUALIFY row_number() OVER (PARTITION BY est_id ORDER BY updated_at DESC) = 1)
SELECT est_id, cnae_fiscal, cnae_secundaria, uf, municipio, porte, situacao, data_inicio, updated_at, received_at FROM cur
