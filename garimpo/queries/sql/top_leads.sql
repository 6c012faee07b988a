SELECT row_number() OVER (
           ORDER BY lead_score DESC, cnpj, razao_social, capital_social, uf, municipio, telefone1, email, lead_score_motivos
       ) AS position,
       lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email, lead_score_motivos
FROM scored
ORDER BY position
LIMIT 100
