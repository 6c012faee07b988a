WITH viewed AS (
    SELECT *, unnest([
        CASE WHEN motivo_exclusao IS NULL THEN 'base' ELSE 'blacklist' END,
        CASE WHEN row_number() OVER (ORDER BY lead_score DESC, cnpj) <= 100 THEN 'top100' END,
        CASE WHEN idade_anos < 1 AND capital_social > 5e5 THEN 'recem' END,
        CASE WHEN idade_anos > 10 AND capital_social > 1e7 AND eh_matriz THEN 'grandes' END,
        CASE WHEN lead_score >= 60 AND tem_email_valido AND tem_telefone_valido THEN 'contataveis' END,
        CASE WHEN nome_grupo_economico IS NOT NULL THEN 'grupos' END,
        CASE WHEN motivo_exclusao IS NULL AND uf_top_imobiliario THEN 'uf_' || uf END
    ]) AS view_name
    FROM leads
),
keyed AS (
    SELECT view_name, cnpj,
           CASE WHEN view_name = 'grupos' THEN qtd_empresas_grupo END AS group_size,
           CASE WHEN view_name = 'grupos' THEN nome_grupo_economico END AS group_name,
           CASE WHEN view_name IN ('recem', 'grandes') THEN capital_social ELSE lead_score END AS sort_value
    FROM viewed
    WHERE view_name IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY view_name ORDER BY group_size DESC, group_name, sort_value DESC, cnpj) AS place,
           (place - 1) // 100 + 1 AS page
    FROM keyed
)
SELECT view_name, page, max(page) OVER (PARTITION BY view_name) AS page_count, count(*) AS leads,
       first(group_name ORDER BY place) AS first_group, first(sort_value ORDER BY place) AS first_value,
       first(cnpj ORDER BY place) AS first_cnpj, last(group_name ORDER BY place) AS last_group,
       last(sort_value ORDER BY place) AS last_value, last(cnpj ORDER BY place) AS last_cnpj
FROM placed
GROUP BY view_name, page
