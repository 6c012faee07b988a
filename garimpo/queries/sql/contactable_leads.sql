SELECT lead_score, razao_social, cnpj, capital_social, uf, municipio, telefone1, email, lead_score_motivos
FROM scored
WHERE lead_score >= 60 AND tem_email_valido AND tem_telefone_valido
ORDER BY lead_score DESC, cnpj
