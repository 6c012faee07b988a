WITH RECURSIVE distances(cnpj_basico, leader_cnpj_basico, hops) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT leader_cnpj_basico, leader_cnpj_basico, 0::BIGINT FROM grouped
    UNION ALL
    SELECT DISTINCT l.other, d.leader_cnpj_basico, d.hops + 1
    FROM distances d JOIN links l USING (cnpj_basico) ANTI JOIN recurring.distances known ON known.cnpj_basico = l.other
)
SELECT * FROM distances
