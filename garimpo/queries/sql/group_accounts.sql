WITH accounts AS (
    SELECT cnpj_basico, coalesce(group_root, cnpj_basico) AS account_root,
           sum(capital_social) OVER (PARTITION BY account_root) AS account_capital
    FROM companies LEFT JOIN grouped USING (cnpj_basico)
),
placed AS (
    SELECT *, max(lead_score) FILTER (motivo_exclusao IS NULL) OVER (PARTITION BY account_root) AS top_score
    FROM scored JOIN accounts USING (cnpj_basico)
)
SELECT account_root, count(DISTINCT cnpj_basico) AS companies, count(*) AS leads,
       count(*) FILTER (motivo_exclusao IS NULL) AS qualified_leads, max(account_capital) AS capital_total,
       min(cnpj) FILTER (motivo_exclusao IS NULL AND lead_score = top_score) AS best_cnpj, max(top_score) AS best_score
FROM placed
GROUP BY account_root
