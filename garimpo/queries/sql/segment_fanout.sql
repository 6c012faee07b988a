SELECT segment, lead_score, lead_score_motivos, razao_social, nome_fantasia, cnpj, capital_social, bucket_capital,
       idade_anos, bucket_idade, matriz_filial, qtd_estabelecimentos, ufs_distintas, uf, municipio, regiao, bairro,
       logradouro, numero, ddd1, telefone1, email, email_dominio_proprio, qtd_socios, tem_socio_pj,
       nome_grupo_economico, qtd_empresas_grupo, cnae_principal, cnae_secundario, parece_spe, data_inicio_atividade,
       cnpj_basico, motivo_exclusao
FROM delivered
WHERE segment IS NOT NULL
