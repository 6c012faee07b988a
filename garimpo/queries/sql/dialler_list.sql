SELECT row_number() OVER (ORDER BY min(place)) AS position, telefone
FROM (
    SELECT telefone, row_number() OVER (ORDER BY lead_score DESC, cnpj, telefone) AS place
    FROM scored
    WHERE motivo_exclusao IS NULL AND telefone <> ''
)
GROUP BY telefone
ORDER BY position
