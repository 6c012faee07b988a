SELECT motivo_exclusao, lead_score, razao_social, cnpj, capital_social, idade_anos, uf, telefone1, email
FROM scored
WHERE motivo_exclusao IS NOT NULL
