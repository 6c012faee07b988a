WITH RECURSIVE
typed_establishments AS (
    SELECT *,
           cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
           situacao_cadastral = '02' AND (cnae_principal = @activity OR contains(cnae_secundario, @activity)) AS in_sector,
           CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}') AND data_inicio_atividade >= '0001'
                THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS started_on,
           coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?'), false) AS tem_email_valido,
           coalesce(regexp_full_match(telefone1, '[0-9]{8,11}\n?'), false) AS tem_telefone_valido,
           regexp_replace(concat(ddd1, telefone1), '[^0-9]', '', 'g') AS phone_digits,
           CASE WHEN length(phone_digits) BETWEEN 8 AND 11 THEN phone_digits ELSE '' END AS telefone
    FROM estabelecimentos
),
typed_companies AS (
    SELECT *,
           CASE WHEN regexp_full_match(capital_social, '[-+0-9.,eE ]+')
                 AND isfinite(try_cast(replace(capital_social, ',', '.') AS DOUBLE))
                THEN try_cast(replace(capital_social, ',', '.') AS DOUBLE) END AS capital
    FROM empresas
),
extracted AS (
    SELECT e.* REPLACE (CASE e.matriz_filial WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL' END AS matriz_filial),
           c.razao_social, c.porte, c.natureza_juridica, c.capital, coalesce(c.capital, 0) AS capital_social
    FROM typed_establishments e JOIN typed_companies c ON e.cnpj_basico = c.cnpj_basico
    WHERE e.in_sector
),
partners AS (
    SELECT DISTINCT * EXCLUDE (cpf_representante)
    FROM socios_raw SEMI JOIN (FROM typed_establishments WHERE in_sector) USING (cnpj_basico)
),
described AS (
    SELECT * REPLACE (started_on AS data_inicio_atividade),
           round((@as_of - started_on) / 365.25::DOUBLE * 10)::BIGINT / 10 AS idade_anos,
           CASE WHEN idade_anos <= -1 THEN NULL
                WHEN idade_anos <= 2 THEN 'nascente (<2y)'
                WHEN idade_anos <= 7 THEN 'crescimento (2-7y)'
                WHEN idade_anos <= 15 THEN 'madura (7-15y)'
                WHEN idade_anos <= 999 THEN 'consolidada (>15y)' END AS bucket_idade,
           CASE WHEN capital_social <= -1 THEN NULL
                WHEN capital_social <= 1e5 THEN 'micro (<100k)'
                WHEN capital_social <= 1e6 THEN 'pequena (100k-1M)'
                WHEN capital_social <= 1e7 THEN 'media (1M-10M)'
                WHEN capital_social <= 1e15 THEN 'grande (>10M)' END AS bucket_capital,
           CASE WHEN uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
                WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
                WHEN uf IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
                WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
                WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul'
                ELSE 'Outro' END AS regiao,
           coalesce(uf IN (@priority_states), false) AS uf_top_imobiliario,
           coalesce(uf IN (@bonus_states), false) AS uf_bonus,
           coalesce(matriz_filial = 'MATRIZ', false) AS eh_matriz,
           -- DuckDB's word boundaries know only ASCII, so they are spelled out here.
           coalesce(regexp_matches(
               '.' || razao_social || '.',
               '(?i)[^\pL\pN_]SPE[^\pL\pN_]|EMPREENDIMENTO|[\s\pZ]III|[\s\pZ](IVV?|V?I{1,3})[^\pL\pN_]'
           ), false) AS parece_spe,
           string_split(lower(coalesce(email, '')), '@')[-1] AS email_dominio,
           nullif(concat_ws(' | ',
               CASE WHEN capital_social < @least_capital THEN 'capital<50k' END,
               CASE WHEN idade_anos < @new_age AND capital_social < @least_capital_if_new THEN 'nova+capital<500k' END,
               CASE WHEN NOT (tem_email_valido OR tem_telefone_valido) THEN 'sem contato' END
           ), '') AS motivo_exclusao
    FROM extracted
),
with_terms AS (
    SELECT *,
           tem_email_valido
               AND email_dominio NOT IN (SELECT mail_domain FROM free_mail_domains)
               AND email_dominio NOT IN ('gmail.com', 'hotmail.com', 'yahoo.com', 'yahoo.com.br', 'outlook.com',
                   'outlook.com.br', 'uol.com.br', 'bol.com.br', 'live.com', 'icloud.com', 'terra.com.br', 'ig.com.br',
                   'globo.com') AS email_dominio_proprio,
           ln(1 + least(greatest(capital_social, 0), 5e7)) / ln(1 + 5e7) AS capital_term,
           least(greatest(coalesce(idade_anos, 0), 0), 15) / 15 AS age_term
    FROM described
),
scored AS (
    SELECT *,
           tem_email_valido::BIGINT + tem_telefone_valido::BIGINT + email_dominio_proprio::BIGINT AS score_contato,
           [capital_term, age_term, eh_matriz::INT, tem_email_valido::INT, tem_telefone_valido::INT,
            email_dominio_proprio::INT, uf_top_imobiliario::INT, uf_bonus::INT] AS terms,
           round_even(list_dot_product(terms, [25, 15, 15, 10, 10, 10, 10, 5]) * 10, 0) / 10 AS lead_score,
           coalesce(nullif(concat_ws(' | ',
               CASE WHEN capital_social >= 1e7 THEN printf('Capital R$%.1fM ✓', capital_social / 1e6)
                    WHEN capital_social >= 1e6 THEN printf('Capital R$%.1fM', capital_social / 1e6) END,
               CASE WHEN eh_matriz THEN 'Matriz ✓' END,
               CASE WHEN idade_anos >= 5 THEN printf('%.0f anos ✓', idade_anos) END,
               CASE WHEN email_dominio_proprio THEN 'Email corporativo ✓' WHEN tem_email_valido THEN 'Email genérico' END,
               CASE WHEN tem_telefone_valido THEN 'Tel ✓' END,
               CASE WHEN uf_top_imobiliario THEN uf || ' ✓' END
           ), ''), 'Sem sinais positivos') AS lead_score_motivos
    FROM with_terms
),
companies AS (
    SELECT cnpj_basico, min(razao_social) AS razao_social, max(capital_social) AS capital_social,
           count(cnpj) AS qtd_estabelecimentos, count(DISTINCT uf) AS ufs_distintas, ufs_distintas > 1 AS multi_estado
    FROM extracted
    GROUP BY cnpj_basico
),
partner_profiles AS (
    SELECT cnpj_basico, count(nome_socio) AS qtd_socios, coalesce(bool_or(tipo_socio = '1'), false) AS tem_socio_pj
    FROM companies LEFT JOIN partners USING (cnpj_basico)
    GROUP BY cnpj_basico
),
stakes AS (
    SELECT DISTINCT cnpj_basico, cpf_cnpj_socio AS partner
    FROM partners SEMI JOIN companies USING (cnpj_basico)
    WHERE length(cpf_cnpj_socio) >= 4
),
links AS (
    SELECT a.cnpj_basico, b.cnpj_basico AS other, count(*) AS shared_ids
    FROM stakes a JOIN stakes b ON a.partner = b.partner AND a.cnpj_basico <> b.cnpj_basico
    GROUP BY ALL
),
members(cnpj_basico, group_root) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, cnpj_basico FROM links
    UNION ALL
    SELECT l.other, min(m.group_root)
    FROM members m JOIN links l USING (cnpj_basico) JOIN recurring.members known ON known.cnpj_basico = l.other
    WHERE m.group_root < known.group_root
    GROUP BY l.other
),
grouped AS (
    SELECT cnpj_basico, group_root,
           dense_rank() OVER (ORDER BY group_root) AS group_number,
           first_value(cnpj_basico) OVER by_capital AS leader_cnpj_basico,
           count(*) OVER (PARTITION BY group_root) AS qtd_empresas_grupo,
           concat('GRUPO ', group_number, ': ', first_value(razao_social) OVER by_capital) AS nome_grupo_economico
    FROM members JOIN companies USING (cnpj_basico)
    WINDOW by_capital AS (PARTITION BY group_root ORDER BY capital_social DESC, cnpj_basico)
),
percentiles AS (
    SELECT DISTINCT uf, capital_social,
           round_even((rank() OVER by_capital + count(*) OVER by_capital) / 2 / count(*) OVER (PARTITION BY uf) * 100, 0)
               / 100 AS percentil_capital_uf
    FROM extracted
    WINDOW by_capital AS (PARTITION BY uf ORDER BY capital_social)
),
leads AS (
    SELECT e.*, percentil_capital_uf, qtd_estabelecimentos, ufs_distintas, multi_estado, qtd_socios, tem_socio_pj,
           nome_grupo_economico, coalesce(qtd_empresas_grupo, 0) AS qtd_empresas_grupo
    FROM scored e
    LEFT JOIN percentiles USING (uf, capital_social)
    JOIN companies USING (cnpj_basico)
    JOIN partner_profiles USING (cnpj_basico)
    LEFT JOIN grouped USING (cnpj_basico)
),
delivered AS (
    SELECT unnest([
               CASE WHEN motivo_exclusao IS NULL THEN 'base' ELSE 'blacklist' END,
               CASE WHEN motivo_exclusao IS NULL AND place <= 100 THEN 'top100' END,
               CASE WHEN motivo_exclusao IS NULL AND idade_anos < 1 AND capital_social > 5e5 THEN 'recem' END,
               CASE WHEN motivo_exclusao IS NULL AND idade_anos > 10 AND capital_social > 1e7 AND eh_matriz THEN 'grandes' END,
               CASE WHEN motivo_exclusao IS NULL AND lead_score >= 60 AND score_contato >= 2 THEN 'contataveis' END,
               CASE WHEN motivo_exclusao IS NULL AND nome_grupo_economico IS NOT NULL THEN 'grupos' END,
               CASE WHEN motivo_exclusao IS NULL AND uf_top_imobiliario THEN 'uf_' || uf END
           ]) AS segment, *
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY motivo_exclusao
            ORDER BY lead_score DESC, cnpj, razao_social, lead_score_motivos, nome_fantasia, capital_social, idade_anos,
                     matriz_filial, uf, municipio, bairro, logradouro, numero, ddd1, telefone1, email, cnae_principal,
                     cnae_secundario, data_inicio_atividade
        ) AS place
        FROM leads
    )
)
