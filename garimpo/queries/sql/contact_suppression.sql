WITH touches AS (
    SELECT cnpj_basico, telefone, outcome_id, converted,
           epoch(contacted_at) >= epoch(TIMESTAMP '2026-03-01' - INTERVAL 30 DAY) AS recent
    FROM lead_outcomes JOIN scored USING (cnpj)
    WHERE epoch(recorded_at) < epoch(TIMESTAMP '2026-03-01')
),
listed AS (
    FROM scored
    WHERE motivo_exclusao IS NULL AND cnpj IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY lead_score DESC, telefone, cnpj_basico) = 1
)
SELECT cnpj, lead_score, telefone,
       CASE WHEN cnpj_basico IN (SELECT cnpj_basico FROM touches WHERE converted) THEN 'customer'
            WHEN cnpj_basico IN (SELECT cnpj_basico FROM touches WHERE recent) THEN 'company_contacted'
            WHEN telefone IN (SELECT telefone FROM touches WHERE recent AND telefone <> '') THEN 'phone_contacted'
            ELSE 'open' END AS status,
       (SELECT count(DISTINCT outcome_id) FROM touches WHERE touches.cnpj_basico = listed.cnpj_basico) AS company_contacts
FROM listed
