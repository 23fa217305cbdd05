-- label_accent_fold: DuckDB statement of what the query returns, over views named as the input tables.
WITH
long_c AS (SELECT nullif(regexp_replace(cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae, nullif(regexp_replace(descr_cnae, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS descr_cnae FROM cnae_long)
SELECT cnae, descr_cnae, translate(descr_cnae, 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOOUUUUYaaaaaaceeeeiiiinoooooouuuuyy') AS descr_ascii FROM long_c
