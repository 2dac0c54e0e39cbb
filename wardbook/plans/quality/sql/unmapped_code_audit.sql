WITH used (table_name, column_name, code, map_name) AS (
    SELECT 'admissions', 'adm_cls', adm_cls, 'class_abc' FROM admissions
    UNION ALL SELECT 'admissions', 'adm_dept_ou', adm_dept_ou, 'moh_dept_adm' FROM admissions
    UNION ALL SELECT 'discharges', 'disch_class', disch_class, 'class_abc' FROM discharges
    UNION ALL SELECT 'discharges', 'dept_ou', dept_ou, 'dept_name' FROM discharges
    UNION ALL SELECT 'inflight', 'class', class, 'class_abc' FROM inflight
    UNION ALL SELECT 'inflight', 'dept_ou', dept_ou, 'dept_name' FROM inflight
    UNION ALL SELECT 'inflight', 'trt_cat', trt_cat, 'acuity' FROM inflight
    UNION ALL SELECT 'inflight', 'ward', ward, 'ward_cls' FROM inflight
    UNION ALL SELECT 'surgeries', 'cls', cls, 'class_abc' FROM surgeries
    UNION ALL SELECT 'soc_visits', 'class', class, 'class_abc' FROM soc_visits
    UNION ALL SELECT 'soc_visits', 'referral_hospital', referral_hospital, 'f04_source' FROM soc_visits
    UNION ALL SELECT 'bed_status', 'ward', ward, 'nrs_ou' FROM bed_status
)
SELECT table_name, column_name, code, map_name,
       CASE WHEN code IS NULL THEN 'null_code' WHEN entry_no IS NULL THEN 'no_entry'
            ELSE 'no_label' END AS reason,
       row_count, row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS row_share
FROM (SELECT *, count(*) AS row_count FROM used GROUP BY ALL) LEFT JOIN codes USING (map_name, code)
QUALIFY label IS NULL
