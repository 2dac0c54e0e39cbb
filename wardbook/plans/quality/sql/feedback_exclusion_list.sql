WITH sensitive AS (SELECT code FROM codes WHERE map_name = 'sensitive_referrer'),
clinic_visits AS (SELECT * FROM soc_visits WHERE status IS DISTINCT FROM 'P'),
found (feed, case_no, day, reason) AS (
    SELECT 'ucc', case_no, visit_date, 'arrival' FROM ucc_visits WHERE arrival_mode = 'Police Vehicle'
    UNION SELECT 'ucc', case_no, visit_date, 'custody' FROM ucc_visits
    WHERE case_end_type IN ('Discharge to Police', 'Discharge to Prison', 'Discharge to DRC')
    UNION SELECT 'ucc', case_no, visit_date, 'referrer' FROM ucc_visits
    WHERE referral_hospital IN (FROM sensitive)
    UNION SELECT 'soc', case_no, visit_date, 'referrer' FROM clinic_visits
    WHERE referral_hospital IN (FROM sensitive)
    UNION SELECT 'soc', case_no, visit_date, 'clinician' FROM clinic_visits
    WHERE attn_mcr LIKE 'LPSY%' OR attn_mcr IN (SELECT code FROM codes WHERE map_name = 'psychiatrist')
    UNION SELECT 'admissions', case_no, adm_date, 'referrer' FROM admissions
    WHERE adm_status IS DISTINCT FROM 'P' AND ref_hosp_1 IN (FROM sensitive)
)
SELECT feed, case_no, strftime(day, '%Y-%m') AS month, list_sort(list(DISTINCT reason)) AS reasons
FROM found WHERE day IS NOT NULL GROUP BY ALL
