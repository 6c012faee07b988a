SELECT razao_social, cnpj, capital_social, idade_anos, uf, municipio, telefone1, email
FROM described
WHERE idade_anos < 1 AND capital_social > 5e5
ORDER BY capital_social DESC, cnpj
