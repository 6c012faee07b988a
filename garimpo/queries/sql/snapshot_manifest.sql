SELECT file_path, file_path[1:7] AS competencia,
       regexp_extract(file_path, 'Empresas|Estabelecimentos|Socios') AS family, file_path[9:] AS file_name,
       advertised_bytes
FROM landed_files
WHERE regexp_full_match(file_path, '[0-9]{4}-[0-9]{2}/(Empresas|Estabelecimentos|Socios)[^/]*\.(?i:zip)')
  AND competencia = (SELECT max(file_path[1:7]) FROM landed_files WHERE regexp_matches(file_path, '^[0-9]{4}-[0-9]{2}/'))
