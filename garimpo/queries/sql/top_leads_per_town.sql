SELECT uf, municipio,
       row_number() OVER (PARTITION BY uf, municipio ORDER BY lead_score DESC, cnpj, razao_social, capital_social) AS position,
       lead_score, cnpj, razao_social, capital_social
FROM scored
WHERE motivo_exclusao IS NULL AND uf IS NOT NULL AND municipio IS NOT NULL
QUALIFY position <= 10
