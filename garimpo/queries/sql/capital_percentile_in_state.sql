SELECT cnpj, uf, capital_social, percentil_capital_uf FROM extracted LEFT JOIN percentiles USING (uf, capital_social)
