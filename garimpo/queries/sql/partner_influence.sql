WITH RECURSIVE
arcs AS (
    SELECT 'company' AS node_kind, cnpj_basico AS node_id, 'partner' AS from_kind, partner AS from_id FROM stakes
    UNION ALL
    SELECT 'partner', partner, 'company', cnpj_basico FROM stakes
),
ranks AS (
    SELECT 0 AS iteration, node_kind, node_id, count(*) AS degree, 1::DOUBLE AS influence FROM arcs GROUP BY ALL
    UNION ALL
    SELECT r.iteration + 1, a.node_kind, a.node_id, count(*), 0.15 + 0.85 * sum(r.influence / r.degree)
    FROM ranks r JOIN arcs a ON a.from_kind = r.node_kind AND a.from_id = r.node_id
    WHERE r.iteration < 20
    GROUP BY ALL
)
SELECT * EXCLUDE (iteration) FROM ranks WHERE iteration = 20
