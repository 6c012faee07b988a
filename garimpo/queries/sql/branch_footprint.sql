SELECT cnpj_basico, qtd_estabelecimentos, ufs_distintas, multi_estado FROM companies
