WITH stays AS (
    SELECT * FROM inpatient_discharges
    WHERE disch_date IS NOT NULL AND ext_pat_no <> 'UNREGISTERED'
      AND coalesce(discharge_type_text, '') NOT LIKE 'Death%'
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
)
SELECT dept_ou, month, count(*) AS index_stays, count(*) FILTER (came_back) AS readmitted,
       readmitted / index_stays AS rate
FROM (
    SELECT dept_ou, strftime(disch_date, '%Y-%m') AS month, EXISTS (
        FROM admissions later
        WHERE later.ext_pat_id = stays.ext_pat_no AND later.case_no <> stays.case_no
          AND left(later.adm_type, 2) IN ('EM', 'DI') AND later.adm_status IS DISTINCT FROM 'P'
          AND later.adm_date - stays.disch_date BETWEEN 1 AND 30
    ) AS came_back
    FROM stays
)
GROUP BY dept_ou, month
