SELECT cnae, count(*) AS establishments, count(*) FILTER (cnae = trim(cnae_principal, ' ')) AS as_primary,
       count(DISTINCT cnpj_basico) AS companies, count(DISTINCT uf) AS states
FROM (
    SELECT *, unnest(list_distinct(
        [trim(code, ' ') FOR code IN list_concat([cnae_principal], string_split(cnae_secundario, ','))]
    )) AS cnae
    FROM estabelecimentos
    WHERE situacao_cadastral = '02'
)
WHERE regexp_full_match(cnae, '[0-9]{7}')
GROUP BY cnae
