SELECT cnpj, razao_social, uf, capital_social, lead_score, motivo_exclusao FROM scored
