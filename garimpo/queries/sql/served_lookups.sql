WITH watched AS (FROM leads SEMI JOIN watchlist USING (cnpj)),
found_leads AS (
    SELECT *, unnest([
        CASE WHEN cnpj IN (SELECT cnpj FROM watched) THEN 'cnpj' END,
        CASE WHEN cnpj_basico IN (SELECT cnpj_basico FROM watched) THEN 'cnpj_basico' END,
        CASE WHEN uf IN (SELECT uf FROM watched) THEN 'uf' END,
        CASE WHEN municipio IN (SELECT municipio FROM watched) THEN 'municipio' END,
        CASE WHEN nome_grupo_economico IN (SELECT nome_grupo_economico FROM watched) THEN 'nome_grupo_economico' END,
        CASE WHEN lead_score >= 60 THEN 'lead_score' END,
        CASE WHEN capital_social > 1e7 THEN 'capital_social' END
    ]) AS lookup
    FROM leads
),
watched_partners AS (FROM partners SEMI JOIN watched USING (cnpj_basico))
SELECT lookup, cnpj_basico, cnpj, razao_social, uf, municipio, nome_grupo_economico, lead_score, capital_social,
       nome_socio, cpf_cnpj_socio, qualificacao_socio
FROM (
    FROM found_leads WHERE lookup IS NOT NULL
    UNION ALL BY NAME SELECT 'partner_company' AS lookup, * FROM watched_partners
    UNION ALL BY NAME SELECT 'partner_id' AS lookup, * FROM partners SEMI JOIN watched_partners USING (cpf_cnpj_socio)
)
