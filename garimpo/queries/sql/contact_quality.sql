SELECT cnpj, tem_email_valido, tem_telefone_valido, email_dominio, email_dominio_proprio, score_contato FROM scored
