SELECT view_name, count(*) AS leads, avg(lead_score) AS mean_score,
       fsum(capital_social) AS capital_total, capital_total / leads AS capital_mean,
       CASE WHEN capital_total >= 1e9 THEN printf('R$ %.2fB', capital_total / 1e9)
            ELSE printf('R$ %.1fM', capital_total / 1e6) END AS capital_total_text,
       printf('R$ %.1fM', capital_mean / 1e6) AS capital_mean_text
FROM (
    SELECT lead_score, capital_social, unnest([
        CASE WHEN motivo_exclusao IS NULL THEN 'base' ELSE 'blacklist' END,
        CASE WHEN row_number() OVER (ORDER BY lead_score DESC, cnpj, razao_social, capital_social) <= 100 THEN 'top100' END,
        CASE WHEN idade_anos < 1 AND capital_social > 5e5 THEN 'recem' END,
        CASE WHEN idade_anos > 10 AND capital_social > 1e7 AND eh_matriz THEN 'grandes' END,
        CASE WHEN lead_score >= 60 AND tem_email_valido AND tem_telefone_valido THEN 'contataveis' END,
        CASE WHEN nome_grupo_economico IS NOT NULL THEN 'grupos' END,
        CASE WHEN motivo_exclusao IS NULL AND uf_top_imobiliario THEN 'uf_' || uf END
    ]) AS view_name
    FROM leads
)
WHERE view_name IS NOT NULL
GROUP BY view_name
