SELECT treatment_ou, specialty, treatment_rm, month, coalesce(sum(theatre_seconds), 0) / 60 AS minutes
FROM (
    SELECT * FROM in_theatre WHERE operation_date >= DATE '2021-01-01'
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
)
WHERE specialty IS NOT NULL AND treatment_rm IS NOT NULL
GROUP BY CUBE ((treatment_ou, specialty, treatment_rm), month)
