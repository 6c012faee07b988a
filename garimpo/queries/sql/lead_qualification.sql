SELECT cnpj, razao_social, nome_fantasia, capital_social, porte, natureza_juridica, matriz_filial, cnae_principal,
       cnae_secundario, situacao_cadastral, data_inicio_atividade, tipo_logradouro, logradouro, numero, complemento,
       bairro, cep, uf, municipio, ddd1, telefone1, email, cnpj_basico, idade_anos, bucket_idade, bucket_capital,
       percentil_capital_uf, regiao, uf_top_imobiliario, eh_matriz, qtd_estabelecimentos, ufs_distintas, multi_estado,
       parece_spe, qtd_socios, tem_socio_pj, tem_email_valido, tem_telefone_valido, email_dominio,
       email_dominio_proprio, score_contato, lead_score, lead_score_motivos, nome_grupo_economico, qtd_empresas_grupo
FROM leads
