SELECT table_name, fault, bad_rows, total_rows
FROM (
    SELECT 'estabelecimentos' AS table_name, count(*) AS total_rows,
           total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM estabelecimentos)) AS repeated_row,
           total_rows - count(cnpj) AS null_key,
           count(cnpj) - count(DISTINCT (cnpj_basico, cnpj_ordem, cnpj_dv)) FILTER (cnpj IS NOT NULL) AS repeated_key,
           count(*) FILTER ((cnpj_basico IN (SELECT cnpj_basico FROM empresas)) IS NOT TRUE) AS no_company,
           count(data_inicio_atividade) - count(started_on) AS bad_start_date
    FROM typed_establishments
    UNION ALL BY NAME
    SELECT 'empresas' AS table_name, count(*) AS total_rows,
           total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas)) AS repeated_row,
           total_rows - count(cnpj_basico) AS null_key,
           count(cnpj_basico) - count(DISTINCT cnpj_basico) AS repeated_key,
           count(capital_social) - count(capital) AS bad_capital
    FROM typed_companies
    UNION ALL BY NAME
    SELECT 'socios_raw' AS table_name, count(*) AS total_rows,
           total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM socios_raw)) AS repeated_row,
           count(*) FILTER ((cnpj_basico IN (SELECT cnpj_basico FROM empresas)) IS NOT TRUE) AS no_company
    FROM socios_raw
) UNPIVOT (bad_rows FOR fault IN (repeated_row, null_key, repeated_key, no_company, bad_start_date, bad_capital))
