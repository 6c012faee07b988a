SELECT razao_social, cnpj, capital_social, idade_anos, uf, municipio, telefone1, email
FROM described
WHERE matriz_filial = 'MATRIZ' AND idade_anos > 10 AND capital_social > 1e7
ORDER BY capital_social DESC, cnpj
