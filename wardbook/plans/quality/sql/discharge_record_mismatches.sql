SELECT DISTINCT case_no, field, admission_value, discharge_value,
       CASE WHEN translate(trim(admission_value, ' '), capitals, lower(capitals))
               = translate(trim(discharge_value, ' '), capitals, lower(capitals))
            THEN 'spelling' ELSE 'conflict' END AS kind,
       month
FROM (
    SELECT case_no, strftime(d.disch_date, '%Y-%m') AS month, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
           unnest(['adm_date', 'disch_date', 'adm_type', 'referring_hospital_text', 'ext_pat_no',
                   'disch_class', 'dept_ou', 'nrs_ou']) AS field,
           unnest([a.adm_date::VARCHAR, a.disch_date::VARCHAR, a.adm_type, ref_hosp_1, ext_pat_id,
                   disch_cls, disch_dept_ou, disch_nrs_ou]) AS admission_value,
           unnest([d.adm_date::VARCHAR, d.disch_date::VARCHAR, d.adm_type, referring_hospital_text,
                   ext_pat_no, disch_class, dept_ou, nrs_ou]) AS discharge_value
    FROM (SELECT * FROM discharges QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)) d
    JOIN admissions a USING (case_no)
)
WHERE admission_value <> discharge_value
