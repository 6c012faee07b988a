SELECT cnpj, cnpj_basico, eh_matriz, lead_score FROM scored
