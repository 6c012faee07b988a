SELECT selection_id,
       lead_score, razao_social, nome_fantasia, cnpj, capital_social, bucket_capital, idade_anos, uf, municipio,
       telefone1, email, email_dominio_proprio, qtd_socios, nome_grupo_economico, lead_score_motivos
FROM (SELECT DISTINCT * FROM lead_selections) JOIN leads USING (cnpj)
WHERE motivo_exclusao IS NULL
