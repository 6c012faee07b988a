SELECT cnpj, lead_score,
       round_even(list_dot_product(terms, [35, 5, 10, 10, 15, 15, 5, 5]) * 10, 0) / 10 AS custom_score,
       rank() OVER (ORDER BY lead_score DESC) AS default_rank,
       rank() OVER (ORDER BY custom_score DESC) AS custom_rank
FROM scored
