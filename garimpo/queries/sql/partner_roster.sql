SELECT cnpj_basico, nome_socio, tipo_socio, qualificacao_socio, data_entrada, faixa_etaria, cpf_cnpj_socio,
       (SELECT count(DISTINCT o.cnpj_basico) FROM partners o
        WHERE o.cpf_cnpj_socio = p.cpf_cnpj_socio AND o.cnpj_basico <> p.cnpj_basico) AS qtd_outras_empresas
FROM partners p SEMI JOIN companies USING (cnpj_basico)
