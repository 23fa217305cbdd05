-- establishment_history: DuckDB statement of what the query returns, over views named as the input tables.
SELECT est_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY est_id ORDER BY updated_at) AS valid_to,
  cnae_fiscal, cnae_secundaria, uf, municipio, porte, situacao, data_inicio, received_at
FROM (SELECT DISTINCT * FROM establishments)
