SELECT cnpj_basico AS company_a, other AS company_b, shared_ids FROM links WHERE cnpj_basico < other AND shared_ids >= 2
