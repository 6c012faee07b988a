SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY lead_score DESC, cnpj, nome_socio, qualificacao_socio, razao_social, uf, capital_social
       ) AS position,
       razao_social, cnpj, uf, capital_social, lead_score, nome_socio, qualificacao_socio
FROM search_requests
JOIN partners
  ON translate(nome_socio, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
     LIKE '%' || translate(partner_term, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || '%'
JOIN scored USING (cnpj_basico)
QUALIFY position <= 100
