-- establishment_ied_alias: DuckDB statement of what the query returns, over views named as the input tables.
WITH
cur AS (SELECT *, regexp_replace(cnae_fiscal, '[^0-9]', '', 'g') AS cnae FROM establishments QUALIFY row_number() OVER (PARTITION BY est_id ORDER BY updated_at DESC) = 1),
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
    END AS alias_2 FROM groups)
SELECT c.est_id, CASE WHEN length(c.cnae) >= 3 THEN substr(c.cnae, 1, 3) END AS cnae_grupo, a.alias_1, a.alias_2 FROM cur c LEFT JOIN aliases a ON CASE WHEN length(c.cnae) >= 3 THEN substr(c.cnae, 1, 3) END = a.cnae_grupo
