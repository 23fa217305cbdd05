-- duplicate_input_rows: DuckDB statement of what the query returns, over views named as the input tables.
SELECT 'cnae_long' AS table_name, (SELECT count(*) FROM cnae_long) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM cnae_long)) AS n_distinct, (SELECT count(*) FROM cnae_long) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cnae_long)) AS n_repeated
UNION ALL
SELECT 'cnae_wide' AS table_name, (SELECT count(*) FROM cnae_wide) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM cnae_wide)) AS n_distinct, (SELECT count(*) FROM cnae_wide) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cnae_wide)) AS n_repeated
UNION ALL
SELECT 'scnt_sheet' AS table_name, (SELECT count(*) FROM scnt_sheet) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM scnt_sheet)) AS n_distinct, (SELECT count(*) FROM scnt_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scnt_sheet)) AS n_repeated
UNION ALL
SELECT 'isic_sheet' AS table_name, (SELECT count(*) FROM isic_sheet) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM isic_sheet)) AS n_distinct, (SELECT count(*) FROM isic_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM isic_sheet)) AS n_repeated
UNION ALL
SELECT 'ocde_sheet' AS table_name, (SELECT count(*) FROM ocde_sheet) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ocde_sheet)) AS n_distinct, (SELECT count(*) FROM ocde_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ocde_sheet)) AS n_repeated
UNION ALL
SELECT 'nib_sheet' AS table_name, (SELECT count(*) FROM nib_sheet) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nib_sheet)) AS n_distinct, (SELECT count(*) FROM nib_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nib_sheet)) AS n_repeated
UNION ALL
SELECT 'ncm_list' AS table_name, (SELECT count(*) FROM ncm_list) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ncm_list)) AS n_distinct, (SELECT count(*) FROM ncm_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ncm_list)) AS n_repeated
UNION ALL
SELECT 'establishments' AS table_name, (SELECT count(*) FROM establishments) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM establishments)) AS n_distinct, (SELECT count(*) FROM establishments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM establishments)) AS n_repeated
UNION ALL
SELECT 'trade_flows' AS table_name, (SELECT count(*) FROM trade_flows) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_flows)) AS n_distinct, (SELECT count(*) FROM trade_flows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_flows)) AS n_repeated
