SELECT uf, date_trunc('month', started_on)::DATE AS opening_month, count(DISTINCT cnpj) AS establishments
FROM typed_establishments
WHERE in_sector AND cnpj IS NOT NULL AND started_on IS NOT NULL
GROUP BY ALL
