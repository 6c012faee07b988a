WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY lead_score DESC, cnpj, razao_social, telefone, email, uf, municipio, capital_social
    ) AS place
    FROM scored
    WHERE motivo_exclusao IS NULL
)
SELECT row_number() OVER (ORDER BY telefone = '', place) AS position, razao_social, cnpj, telefone,
       concat('+55' || nullif(telefone, '')) AS telefone_e164,
       concat('https://wa.me/55' || nullif(telefone, '')) AS whatsapp_url,
       concat(email) AS email, uf, municipio, capital_social, lead_score
FROM (FROM placed QUALIFY telefone = '' OR place = min(place) OVER (PARTITION BY telefone))
ORDER BY position
