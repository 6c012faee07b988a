SELECT cnpj, cnpj_basico, razao_social, uf, municipio, regiao, data_inicio_atividade::VARCHAR AS data_inicio_atividade,
       bucket_idade, bucket_capital, capital_social, lead_score, nome_grupo_economico,
       (SELECT count(*) FROM partners p WHERE p.cnpj_basico = leads.cnpj_basico) AS partner_rows
FROM leads
