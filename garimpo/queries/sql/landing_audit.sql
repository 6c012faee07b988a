SELECT file_path, competencia, family, landed_bytes, status,
       CASE WHEN status = 'oversize' THEN advertised_bytes ELSE advertised_bytes - landed_bytes END AS bytes_to_fetch,
       bool_and(status = 'complete') OVER same_month
           AND bool_or(family = 'Empresas') OVER same_month
           AND bool_or(family = 'Estabelecimentos') OVER same_month AS month_complete
FROM (
    SELECT *, file_path[1:7] AS competencia, regexp_extract(file_path, 'Empresas|Estabelecimentos|Socios') AS family,
           octet_length(file_bytes) AS landed_bytes,
           CASE WHEN landed_bytes = advertised_bytes THEN 'complete'
                WHEN landed_bytes > advertised_bytes THEN 'oversize'
                WHEN landed_bytes = 0 THEN 'missing'
                ELSE 'partial' END AS status
    FROM landed_files
    WHERE regexp_full_match(file_path, '[0-9]{4}-[0-9]{2}/(Empresas|Estabelecimentos|Socios)[^/]*\.(?i:zip)')
)
WINDOW same_month AS (PARTITION BY competencia)
