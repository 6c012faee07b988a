SELECT cnpj, razao_social, uf, regiao, porte, idade_anos, lead_score, score_contato, qtd_estabelecimentos,
       qtd_empresas_grupo
FROM leads
WHERE regiao IN ('Sudeste', 'Sul') AND porte IN ('03', '05') AND idade_anos BETWEEN 2 AND 15
  AND lead_score BETWEEN 60 AND 100 AND score_contato >= 2 AND nome_grupo_economico IS NOT NULL
ORDER BY qtd_estabelecimentos DESC, cnpj
