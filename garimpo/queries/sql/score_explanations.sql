SELECT cnpj, lead_score, lead_score_motivos FROM scored
