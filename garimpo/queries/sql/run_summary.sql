SELECT name AS segment,
       (SELECT count(*) FROM delivered WHERE delivered.segment = name) AS segment_rows,
       (SELECT count(*) FROM leads) AS total_leads,
       (SELECT count(*) FROM leads WHERE motivo_exclusao IS NULL) AS qualified_leads,
       (SELECT count(DISTINCT group_root) FROM grouped) AS group_count
FROM unnest([
    'top100', 'recem', 'grandes', 'contataveis', 'grupos', 'base', 'uf_SP', 'uf_RJ', 'uf_MG', 'uf_PR', 'uf_SC', 'blacklist'
]) AS catalogue(name)
