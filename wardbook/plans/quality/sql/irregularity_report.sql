SELECT rule, case_no, found, expected, count(*) AS row_count, min(day) AS first_date,
       max(day) AS last_date
FROM (
    SELECT 'census_in_day_ward' AS rule, case_no, ward AS found, NULL AS expected, inflight_date AS day
    FROM inflight WHERE ward IN ('LWASW', 'LWDSW')
    UNION ALL
    SELECT 'referral_mismatch', case_no, referral_type, label, visit_date
    FROM soc_visits JOIN codes ON map_name = 'usual_type' AND code = referral_hospital
    WHERE status IS DISTINCT FROM 'P' AND referral_type <> label
)
GROUP BY ALL
