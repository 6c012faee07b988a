SELECT date_trunc('week', make_timestamp(epoch_us(contacted_at)))::DATE AS week_start,
       coalesce(floor(best_score / 10) * 10, -1)::BIGINT AS score_band,
       count(*) AS contacts, count(converted) AS decided, count(*) FILTER (converted) AS conversions
FROM (SELECT DISTINCT * FROM lead_outcomes)
LEFT JOIN (SELECT cnpj, max(lead_score) AS best_score FROM scored GROUP BY cnpj) USING (cnpj)
GROUP BY ALL
