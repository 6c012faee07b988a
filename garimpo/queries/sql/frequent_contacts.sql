SELECT contact_kind, contact, count(*) AS rows_estimate
FROM (
    SELECT 'phone' AS contact_kind, telefone AS contact FROM typed_establishments WHERE telefone <> ''
    UNION ALL
    SELECT 'email', lower(rtrim(email, chr(10))) FROM typed_establishments WHERE tem_email_valido
)
GROUP BY contact_kind, contact
QUALIFY count(*) * 1000 >= sum(count(*)) OVER (PARTITION BY contact_kind)
