SELECT cnpj_basico AS watched_root, other AS other_root, shared_ids
FROM links
WHERE cnpj_basico IN (SELECT cnpj_basico FROM extracted JOIN watchlist USING (cnpj))
