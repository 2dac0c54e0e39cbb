SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY status, owner, file_name, directory) AS position,
       owner, status, created_at, modified_at, url
FROM owner_files
