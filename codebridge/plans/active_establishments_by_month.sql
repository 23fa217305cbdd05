-- active_establishments_by_month: DuckDB statement of what the query returns, over views named as the input tables.
WITH
ocde_c AS (SELECT nullif(regexp_replace(isic, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS isic, nullif(regexp_replace(ocde_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS ocde_class FROM ocde_sheet),
isic_c AS (SELECT _file, _row, nullif(regexp_replace(c1, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c1, nullif(regexp_replace(c2, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c2, nullif(regexp_replace(c3, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c3, nullif(regexp_replace(c4, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c4, nullif(regexp_replace(c5, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c5, nullif(regexp_replace(c6, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS c6 FROM isic_sheet),
pairs0 AS (SELECT regexp_replace(c3, '[^0-9]', '', 'g') AS cnae, c1 AS isic, array_to_string(list_transform(string_split(regexp_replace(lower(c2), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS isic_descr, array_to_string(list_transform(string_split(regexp_replace(lower(c5), '([.!?][\t\n\x0B\f\r\x{85}\p{Z}]+)', '\1' || chr(57344), 'g'), chr(57344)), lambda p: regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 1) || upper(regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 2)) || regexp_extract(p, '(?s)^(\P{L}*)(\p{L}?)(.*)$', 3)), '') AS cnae_descr, c6 AS isic_obs FROM isic_c WHERE _row > 54),
pairs AS (SELECT nullif(cnae, '') AS cnae, CASE WHEN length(cnae) >= 2 THEN substr(cnae, 1, 2) END AS cnae_divisao, CASE WHEN length(cnae) >= 3 THEN substr(cnae, 1, 3) END AS cnae_grupo, CASE WHEN length(cnae) >= 4 THEN substr(cnae, 1, 4) END AS cnae_classe, nullif(cnae_descr, '') AS cnae_descr, isic, CASE WHEN length(isic) >= 2 THEN substr(isic, 1, 2) END AS isic_divisao, CASE WHEN length(isic) >= 3 THEN substr(isic, 1, 3) END AS isic_grupo, CASE WHEN length(isic) >= 4 THEN substr(isic, 1, 4) END AS isic_classe, nullif(isic_descr, '') AS isic_descr, isic_obs FROM pairs0 WHERE isic IS NOT NULL AND NOT regexp_matches(isic, '^[A-Z]$')),
t7 AS (SELECT o.isic, o.ocde_class, p.cnae, count(*) OVER (PARTITION BY p.cnae) AS n_isic_por_cnae, count(*) OVER (PARTITION BY o.isic) AS n_cnae_por_isic FROM ocde_c o LEFT JOIN pairs p ON o.isic IS NOT DISTINCT FROM p.isic),
t7s AS (SELECT isic, ocde_class, cnae, n_isic_por_cnae, n_cnae_por_isic, CASE WHEN n_cnae_por_isic = 1 AND n_isic_por_cnae = 1 THEN '1:1' WHEN n_cnae_por_isic > 1 AND n_isic_por_cnae = 1 THEN '1:n' WHEN n_cnae_por_isic = 1 AND n_isic_por_cnae > 1 THEN 'n:1' ELSE 'n:n' END AS cardinalidade, CASE WHEN n_cnae_por_isic = 1 AND n_isic_por_cnae = 1 THEN 'típica' ELSE 'não típica' END AS status FROM t7),
wide_c AS (SELECT nullif(regexp_replace(cnae_secao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao, nullif(regexp_replace(cnae_secao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_secao_descr, nullif(regexp_replace(cnae_divisao, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao, nullif(regexp_replace(cnae_divisao_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_divisao_descr, nullif(regexp_replace(cnae_grupo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo, nullif(regexp_replace(cnae_grupo_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_grupo_descr, nullif(regexp_replace(cnae_classe, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe, nullif(regexp_replace(cnae_classe_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_classe_descr, nullif(regexp_replace(cnae_subclasse, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse, nullif(regexp_replace(cnae_subclasse_descr, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cnae_subclasse_descr FROM cnae_wide),
groups AS (SELECT DISTINCT cnae_divisao, cnae_grupo, cnae_grupo_descr FROM wide_c WHERE cnae_secao = 'C'),
aliases AS (SELECT cnae_divisao, cnae_grupo, cnae_grupo_descr, CASE
      WHEN cnae_divisao = '21' THEN 'Indústria farmacêutica'
      WHEN cnae_divisao = '26' THEN 'Complexo eletrônico'
      WHEN cnae_grupo = '304' THEN 'Fabricação de aeronaves'
      WHEN cnae_divisao = '29' THEN 'Fab. veícs. automotores, reboqs. e carrocerias'
      WHEN cnae_grupo = '325' THEN 'Fab. I&M uso médico e odontolog., arts. óticos'
      WHEN cnae_divisao = '28' THEN 'Fab. M&E'
      WHEN cnae_divisao = '20' THEN 'Fab. de químicos (exc. farmacêuticos)'
      WHEN cnae_divisao = '27' THEN 'Fab. máqs., apars. e maters. elétricos'
      WHEN cnae_grupo = '255' THEN 'Fab. equip. bélicos pesados, armas e munição'
      WHEN cnae_grupo IN ('303', '305', '309') THEN 'Fab. de veícs. ferrov., militares e não espec.'
      WHEN cnae_divisao = '22' THEN 'Fab. prods. borracha e mat. plástico'
      WHEN cnae_grupo IN ('321', '322', '323', '324', '329') THEN 'Fab. bens diversos (exc. I&M)'
      WHEN cnae_divisao = '23' THEN 'Fab. prods. minerais não-metáls.'
      WHEN cnae_divisao = '24' THEN 'Metalurgia'
      WHEN cnae_grupo = '301' THEN 'Fab. de embarcações'
      WHEN cnae_divisao = '33' THEN 'Manutenç., reparaç., intalaç. de M&E'
      WHEN cnae_divisao IN ('13', '14', '15') THEN 'Fab. têxteis, arts. vestuário, couro e calçados'
      WHEN cnae_divisao IN ('16', '17', '18', '31') THEN 'Fab. prods. madeira, móveis, papel, celulose, impress.'
      WHEN cnae_divisao IN ('10', '11', '12') THEN 'Fab. bens alimentícios, bebida e fumo'
      WHEN cnae_grupo IN ('251', '252', '253', '254', '259') THEN 'Fab. prods. de metal'
      WHEN cnae_divisao = '19' THEN 'Fab. coque, prods, derivs. petróleo e biocombs.'
      WHEN cnae_divisao IN ('5', '6', '7', '8', '9') THEN 'Indústria Extrativista'
    END AS alias_1, CASE
      WHEN cnae_grupo IN ('262', '263') THEN 'Material de escritório e informática'
      WHEN cnae_grupo = '264' THEN 'Equipamento de rádio, tv e comunicação'
      WHEN cnae_grupo IN ('265', '266', '267', '268') THEN 'Instrumentos médicos, de ótica e precisão'
    END AS alias_2 FROM groups),
t8 AS (
  SELECT g.cnae_divisao, g.cnae_grupo, g.cnae_grupo_descr, mg.ocde_class AS regra_tipica_grupo, md.ocde_class AS regra_tipica_divisao,
    CASE
      WHEN g.cnae_grupo IN ('151', '152', '153') THEN 'Média Baixa'
      WHEN g.cnae_grupo = '154' THEN 'Média'
      WHEN g.cnae_divisao = '16' THEN 'Média Baixa'
      WHEN g.cnae_grupo IN ('191', '192') THEN 'Média Baixa'
      WHEN g.cnae_grupo = '193' THEN 'Média Alta'
      WHEN g.cnae_divisao = '20' THEN 'Média Alta'
      WHEN g.cnae_divisao = '22' THEN 'Média'
    END AS regra_atipica,
    coalesce(mg.ocde_class, md.ocde_class, CASE
      WHEN g.cnae_grupo IN ('151', '152', '153') THEN 'Média Baixa'
      WHEN g.cnae_grupo = '154' THEN 'Média'
      WHEN g.cnae_divisao = '16' THEN 'Média Baixa'
      WHEN g.cnae_grupo IN ('191', '192') THEN 'Média Baixa'
      WHEN g.cnae_grupo = '193' THEN 'Média Alta'
      WHEN g.cnae_divisao = '20' THEN 'Média Alta'
      WHEN g.cnae_divisao = '22' THEN 'Média'
    END) AS ocde_class,
    a.alias_1, a.alias_2
  FROM groups g
  LEFT JOIN t7s mg ON g.cnae_grupo IS NOT DISTINCT FROM mg.cnae
  LEFT JOIN (SELECT * FROM t7s WHERE status = 'típica') md ON g.cnae_divisao IS NOT DISTINCT FROM md.cnae
  LEFT JOIN aliases a ON g.cnae_grupo IS NOT DISTINCT FROM a.cnae_grupo),
rules AS (SELECT cnae_grupo, ocde_class FROM t8),
span AS (SELECT date_trunc('month', min(updated_at)) AS first_month, date_trunc('month', max(updated_at)) AS last_month FROM establishments),
months AS (SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month FROM span),
states AS (SELECT m.month, e.est_id, arg_max(e.situacao, e.updated_at) AS situacao, arg_max(coalesce(regexp_replace(cnae_fiscal, '[^0-9]', '', 'g'), ''), e.updated_at) AS cnae
  FROM months m JOIN establishments e ON e.updated_at < m.month + INTERVAL 1 MONTH GROUP BY ALL),
classes AS (SELECT DISTINCT cnae_grupo, ocde_class FROM rules WHERE ocde_class IS NOT NULL)
SELECT s.month::DATE AS month, c.ocde_class, count(*) AS n_active
FROM states s LEFT JOIN classes c ON length(s.cnae) >= 3 AND c.cnae_grupo = substr(s.cnae, 1, 3)
WHERE s.situacao = 'ATIVA' GROUP BY ALL
