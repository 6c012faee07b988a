SELECT cnpj, razao_social, parece_spe FROM described
