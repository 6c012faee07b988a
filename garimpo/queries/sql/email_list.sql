SELECT row_number() OVER (ORDER BY min(place)) AS position, address AS email
FROM (
    SELECT rtrim(email, chr(10)) AS address, row_number() OVER (ORDER BY lead_score DESC, cnpj, address) AS place
    FROM scored
    WHERE motivo_exclusao IS NULL AND tem_email_valido
)
GROUP BY address
ORDER BY position
