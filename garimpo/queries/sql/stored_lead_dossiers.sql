WITH picked AS (
    FROM leads
    WHERE motivo_exclusao IS NULL AND cnpj IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj ORDER BY lead_score DESC, razao_social, nome_fantasia, lead_score_motivos, capital_social, idade_anos
    ) = 1
),
roster AS (
    SELECT cnpj_basico, nome_socio,
           (SELECT count(DISTINCT o.cnpj_basico) FROM partners o
            WHERE o.cpf_cnpj_socio = p.cpf_cnpj_socio AND o.cnpj_basico <> p.cnpj_basico) AS other_companies
    FROM partners p
),
top_partners AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS partners, count(nome_socio) OVER (PARTITION BY cnpj_basico) AS named
    FROM roster
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY other_companies DESC, nome_socio) = 1
),
top_siblings AS (
    SELECT p.cnpj, count(*) OVER (PARTITION BY p.cnpj) AS siblings, s.cnpj AS top_sibling_cnpj,
           s.capital_social AS top_sibling_capital
    FROM picked p JOIN leads s ON s.nome_grupo_economico = p.nome_grupo_economico AND s.cnpj IS DISTINCT FROM p.cnpj
    QUALIFY row_number() OVER (PARTITION BY p.cnpj ORDER BY s.capital_social DESC, s.cnpj) = 1
)
SELECT cnpj, coalesce(razao_social, '(sem razão social)') AS razao_social, lead_score,
       format('R$ {:,.2f}', capital_social) AS capital_text, idade_anos,
       concat(nome_grupo_economico) AS nome_grupo_economico, qtd_empresas_grupo,
       3 + least(coalesce(named, 0), 5) AS links, coalesce(partners, 0) AS partners, nome_socio AS top_partner,
       other_companies AS top_partner_others, coalesce(siblings, 0) AS siblings, top_sibling_cnpj, top_sibling_capital
FROM picked LEFT JOIN top_partners USING (cnpj_basico) LEFT JOIN top_siblings USING (cnpj)
