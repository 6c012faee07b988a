SELECT @campaign AS campaign, cnpj, cnpj_basico, uf, capital_social, idade_anos,
       CASE WHEN bucket_idade IS NOT NULL
            THEN 1 + len([inner_limit FOR inner_limit IN [@age_limits] IF idade_anos > inner_limit]) END AS age_band,
       CASE WHEN bucket_capital IS NOT NULL
            THEN 1 + len([inner_limit FOR inner_limit IN [@capital_limits] IF capital_social > inner_limit]) END AS capital_band,
       percentil_capital_uf, uf_top_imobiliario, lead_score, lead_score_motivos, nome_grupo_economico, qtd_empresas_grupo,
       capital_social < @least_capital AS low_capital,
       coalesce(idade_anos < @new_age AND capital_social < @least_capital_if_new, false) AS too_new,
       NOT (tem_email_valido OR tem_telefone_valido) AS no_contact
FROM leads
