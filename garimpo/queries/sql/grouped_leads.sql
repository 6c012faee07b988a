SELECT nome_grupo_economico, qtd_empresas_grupo, lead_score, razao_social, nome_fantasia, cnpj, capital_social,
       bucket_capital, idade_anos, uf, municipio, telefone1, email, email_dominio_proprio, qtd_socios, lead_score_motivos
FROM leads
WHERE nome_grupo_economico IS NOT NULL
ORDER BY qtd_empresas_grupo DESC, nome_grupo_economico, lead_score DESC, cnpj
