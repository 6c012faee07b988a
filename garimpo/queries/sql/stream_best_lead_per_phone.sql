SELECT telefone, first(cnpj ORDER BY lead_score DESC, cnpj) AS cnpj, max(lead_score) AS lead_score, count(*) AS leads
FROM scored
WHERE motivo_exclusao IS NULL AND telefone <> ''
GROUP BY telefone
