SELECT nome_grupo_economico, qtd_empresas_grupo, razao_social, cnpj, uf, capital_social, lead_score
FROM leads
WHERE qtd_empresas_grupo >= 3
ORDER BY qtd_empresas_grupo DESC, nome_grupo_economico, lead_score DESC, cnpj
