SELECT cnpj_basico,
       (SELECT count(*) FROM links l WHERE l.cnpj_basico = c.cnpj_basico) AS neighbours,
       (SELECT count(*) FROM stakes s
        WHERE s.cnpj_basico = c.cnpj_basico
          AND s.partner IN (SELECT partner FROM stakes GROUP BY partner HAVING count(*) > 1)) AS shared_ids
FROM companies c
