SELECT string_split(path, '/')[-1] AS name, file_id, content, strlen(content) AS n_bytes
FROM csv_files
WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, file_id DESC) = 1
