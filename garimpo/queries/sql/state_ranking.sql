SELECT uf, count(*) AS qtd_empresas,
       round(sum(capital_social::DECIMAL(28, 4)), -7)::DOUBLE / 1e9 AS capital_total_bi,
       round(sum(capital_social::DECIMAL(28, 4)) / (count(*) * 10000)) / 100 AS capital_medio_mi,
       round(sum(round(lead_score * 10)) / count(*)) / 10 AS score_medio
FROM scored
GROUP BY uf
ORDER BY capital_total_bi DESC, uf
