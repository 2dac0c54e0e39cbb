SELECT surgeon, specialty, month, count(*) AS procedure_count
FROM operated
WHERE operation_date >= DATE '2021-01-01' AND surgeon IS NOT NULL AND specialty IS NOT NULL
GROUP BY CUBE ((surgeon, specialty), month)
