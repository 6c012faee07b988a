SELECT partner AS cpf_cnpj_socio, cnpj_basico, count(*) OVER (PARTITION BY partner) AS portfolio_size
FROM stakes
QUALIFY portfolio_size > 1
