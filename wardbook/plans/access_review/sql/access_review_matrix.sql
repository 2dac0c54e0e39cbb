WITH owners AS (
    SELECT owner, count(*) FILTER (status = 'Pending Review') AS owner_pending,
           row_number() OVER (ORDER BY owner_pending DESC, owner) AS owner_position
    FROM owner_files GROUP BY owner
)
SELECT owner, category, coalesce(file.status, '-') AS status, url, owner_pending, owner_position
FROM (FROM owners, (SELECT DISTINCT category FROM owner_files))
LEFT JOIN owner_files file USING (owner, category)
QUALIFY row_number() OVER (PARTITION BY owner, category ORDER BY file.status, file_name, directory) = 1
