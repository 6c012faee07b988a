WITH profiled AS (
    SELECT cnpj, cnpj_basico, coalesce(razao_social, '(sem razão social)') AS name
    FROM scored SEMI JOIN lead_selections USING (cnpj)
    WHERE motivo_exclusao IS NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY lead_score DESC, razao_social) = 1
),
first_partners AS (
    FROM partners QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY nome_socio) <= 5
)
SELECT cnpj, link_kind, 'https://www.google.com/search?q=' || replace(search, '%20', '+') AS url
FROM (
    SELECT cnpj, 'web' AS link_kind, url_encode(name) || '+' || url_encode(cnpj) AS search FROM profiled
    UNION ALL
    SELECT cnpj, 'company', 'site:linkedin.com/company+' || url_encode(name) FROM profiled
    UNION ALL
    SELECT cnpj, 'news', url_encode(name) || '&tbm=nws' FROM profiled
    UNION ALL
    SELECT cnpj, 'partner', 'site:linkedin.com/in+' || url_encode(nome_socio)
    FROM profiled JOIN first_partners USING (cnpj_basico)
    WHERE nome_socio IS NOT NULL
)
