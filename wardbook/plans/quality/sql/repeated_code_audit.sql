SELECT map_name, code, entry_no, label, entry_no IN (SELECT entry_no FROM codes) AS in_force
FROM code_maps
QUALIFY count(*) OVER (PARTITION BY map_name, code) > 1
