SELECT row_number() OVER (
           ORDER BY lead_score DESC, cnpj, razao_social, nome_fantasia, capital_social, idade_anos, uf, municipio,
                    telefone1, email, qtd_socios, nome_grupo_economico, lead_score_motivos
       ) AS position,
       ceil(position / 100)::BIGINT AS page, ceil(count(*) OVER () / 100)::BIGINT AS page_count,
       lead_score, razao_social, nome_fantasia, coalesce(cnpj, '') AS cnpj,
       format('R$ {:,}', round_even(capital_social, 0)::HUGEINT) AS capital_social, bucket_capital, idade_anos, uf,
       municipio, telefone1, email, email_dominio_proprio, qtd_socios, nome_grupo_economico, lead_score_motivos
FROM leads
WHERE motivo_exclusao IS NULL
ORDER BY position
