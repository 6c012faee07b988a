SELECT cpf_cnpj_socio, count(DISTINCT cnpj_basico) AS companies,
       count(DISTINCT nullif(upper(trim(nome_socio, ' ')), '')) AS distinct_names,
       coalesce(bool_or(tipo_socio = '1'), false) AS is_corporate, length(cpf_cnpj_socio) >= 4 AS usable_id
FROM partners
WHERE cpf_cnpj_socio IS NOT NULL
GROUP BY cpf_cnpj_socio
