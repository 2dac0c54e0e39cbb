SELECT month, clinical_dept, visit_tag, pat_class, count(*) AS visits
FROM attended
WHERE visit_date IS NOT NULL AND load_seq IN (
    SELECT min(load_seq) FROM soc_visits GROUP BY case_no, visit_date, visit_time, visit_no
)
GROUP BY ALL
