SELECT 'leads' AS table_name, facet, facet_value, count(*) AS row_count
FROM described UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (uf, matriz_filial, regiao, bucket_capital, bucket_idade))
GROUP BY ALL
UNION ALL
SELECT 'partners', facet, facet_value, count(*)
FROM partners UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (qualificacao_socio, tipo_socio))
GROUP BY ALL
