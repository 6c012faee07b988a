SELECT cnpj, uf, regiao, uf_top_imobiliario, uf_bonus FROM described
