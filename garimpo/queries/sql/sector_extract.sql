SELECT cnpj, razao_social, nome_fantasia, capital AS capital_social, porte, natureza_juridica, matriz_filial,
       cnae_principal, cnae_secundario, situacao_cadastral, data_inicio_atividade, tipo_logradouro, logradouro, numero,
       complemento, bairro, cep, uf, municipio, ddd1, telefone1, email, cnpj_basico
FROM extracted
