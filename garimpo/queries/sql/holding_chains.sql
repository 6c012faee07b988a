WITH RECURSIVE
owners AS (
    SELECT DISTINCT cnpj_basico, cpf_cnpj_socio[1:8] AS owner_root
    FROM socios_raw
    WHERE tipo_socio = '1' AND regexp_full_match(cpf_cnpj_socio, '[0-9]{14}') AND cnpj_basico <> owner_root
),
chains(cnpj_basico, owner_root, depth) USING KEY (cnpj_basico, owner_root) AS (
    SELECT cnpj_basico, cnpj_basico, 0::BIGINT FROM companies
    UNION ALL
    SELECT DISTINCT c.cnpj_basico, o.owner_root, c.depth + 1
    FROM chains c JOIN owners o ON o.cnpj_basico = c.owner_root
    ANTI JOIN recurring.chains known ON known.cnpj_basico = c.cnpj_basico AND known.owner_root = o.owner_root
)
SELECT *, owner_root NOT IN (SELECT cnpj_basico FROM owners) AS is_top FROM chains WHERE depth > 0
