WITH RECURSIVE
named AS (
    SELECT DISTINCT cnpj_basico, cpf_cnpj_socio, upper(trim(nome_socio, ' ')) AS name
    FROM partners SEMI JOIN companies USING (cnpj_basico)
    WHERE length(cpf_cnpj_socio) >= 4 AND name <> ''
),
ties AS (
    SELECT DISTINCT a.cnpj_basico, b.cnpj_basico AS other
    FROM named a JOIN named b USING (cpf_cnpj_socio, name)
    WHERE a.cnpj_basico <> b.cnpj_basico
),
roots(cnpj_basico, group_root) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, cnpj_basico FROM ties
    UNION ALL
    SELECT t.other, min(r.group_root)
    FROM roots r JOIN ties t USING (cnpj_basico) JOIN recurring.roots known ON known.cnpj_basico = t.other
    WHERE r.group_root < known.group_root
    GROUP BY t.other
)
SELECT *, count(*) OVER (PARTITION BY group_root) AS group_size FROM roots
