SELECT load_seq, operation_date, case_no, sub_specialty, specialty, treatment_ou, surgeon,
       surgeon_mcr_no, specialty_rows, surgeon_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY surgeon, specialty) AS specialty_rows,
           count(*) OVER (PARTITION BY surgeon) AS surgeon_rows,
           count(DISTINCT specialty) OVER (PARTITION BY surgeon) AS specialties
    FROM operated
    WHERE operation_date >= DATE '2021-01-01' AND surgeon IS NOT NULL AND specialty IS NOT NULL
)
WHERE specialties > 1
QUALIFY rank() OVER (PARTITION BY surgeon ORDER BY specialty_rows, specialty) = 1
