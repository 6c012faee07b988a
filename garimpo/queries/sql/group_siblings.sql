SELECT watched_cnpj, razao_social, cnpj, uf, capital_social, lead_score
FROM (
    SELECT DISTINCT cnpj AS watched_cnpj, nome_grupo_economico
    FROM leads JOIN watchlist USING (cnpj)
    WHERE motivo_exclusao IS NULL
)
JOIN leads USING (nome_grupo_economico)
WHERE cnpj IS DISTINCT FROM watched_cnpj
ORDER BY watched_cnpj, capital_social DESC, cnpj
