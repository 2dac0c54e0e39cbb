SELECT ward, month, count(*) AS patient_days
FROM stayed
WHERE month LIKE '2021-%' AND ward IS NOT NULL
GROUP BY CUBE (ward, month)
