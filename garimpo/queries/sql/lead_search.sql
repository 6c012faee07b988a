SELECT search_id, cnpj, razao_social, nome_fantasia, uf, lead_score
FROM (
    SELECT search_id,
           upper(regexp_replace(coalesce(name_term, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name_text,
           regexp_replace(coalesce(id_term, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS id_text
    FROM search_requests
    WHERE partner_term IS NULL
)
JOIN scored
  ON (name_text = '' OR contains(upper(razao_social), name_text) OR contains(upper(nome_fantasia), name_text))
 AND (id_text = '' OR contains(cnpj, id_text))
