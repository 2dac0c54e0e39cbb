SELECT CASE setting WHEN 'inpatient' THEN 'F14' ELSE 'F15' END AS form, specialty, operation_table,
       month, count(*) AS procedure_count
FROM operated
WHERE operation_date >= DATE '2021-01-01' AND setting || specialty || operation_table IS NOT NULL
GROUP BY form, CUBE ((specialty, operation_table), month)
