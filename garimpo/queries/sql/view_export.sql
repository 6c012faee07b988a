WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY lead_score DESC, cnpj, razao_social, nome_fantasia, capital_social, idade_anos, uf, municipio,
                    telefone1, email, qtd_socios, nome_grupo_economico, lead_score_motivos, telefone
    ) AS place
    FROM leads
    WHERE motivo_exclusao IS NULL
),
kept AS (
    SELECT *
    FROM unnest(['50', '100', '500', '1000', 'all']) AS limits(export_limit)
    JOIN placed ON export_limit = 'all' OR place <= try_cast(export_limit AS BIGINT)
    QUALIFY telefone = '' OR place = min(place) OVER (PARTITION BY export_limit, telefone)
)
SELECT export_limit, row_number() OVER (PARTITION BY export_limit ORDER BY telefone = '', place) AS position,
       lead_score, razao_social, nome_fantasia, cnpj, capital_social, bucket_capital, idade_anos, uf, municipio,
       telefone1, email, email_dominio_proprio, qtd_socios, nome_grupo_economico, lead_score_motivos
FROM kept
