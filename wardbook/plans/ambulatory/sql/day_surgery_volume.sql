SELECT clinical_dept, sub_specialty, treatment_ou, resident_type, pat_class, month,
       count(*) AS procedure_count, count(*) FILTER (is_episode) AS episodes
FROM (
    SELECT *, load_seq = min(load_seq) OVER (PARTITION BY case_no) AS is_episode
    FROM operated WHERE operation_date >= DATE '2021-01-01' AND setting = 'day'
)
WHERE clinical_dept || sub_specialty || treatment_ou || resident_type || pat_class IS NOT NULL
GROUP BY CUBE ((clinical_dept, sub_specialty, treatment_ou, resident_type, pat_class), month)
