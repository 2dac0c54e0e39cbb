-- The first check, against an empty log.
WITH recent AS (
    SELECT * REPLACE (if(specialty = 'Chronic Medicine', 'Fast Medicine', specialty) AS specialty)
    FROM operated WHERE operation_date >= DATE '2021-01-01'
), rarest AS (
    SELECT surgeon, first(specialty ORDER BY n, specialty) AS specialty
    FROM (SELECT surgeon, specialty, count(*) AS n FROM recent WHERE specialty NOTNULL GROUP BY ALL)
    GROUP BY surgeon HAVING count(*) > 1
)
SELECT rule, case_no, found, 0::BIGINT AS rows_before, count(*) AS rows_after, 'new' AS state
FROM (
    SELECT 'census_in_day_ward' AS rule, case_no, ward AS found
    FROM inflight WHERE ward IN ('LWASW', 'LWDSW')
    UNION ALL
    SELECT 'referral_mismatch', case_no, referral_type
    FROM soc_visits JOIN codes ON map_name = 'usual_type' AND code = referral_hospital
    WHERE status IS DISTINCT FROM 'P' AND referral_type <> label
    UNION ALL
    SELECT 'theatre_service', case_no, sub_specialty FROM in_theatre
    WHERE operation_date >= DATE '2021-01-01'
      AND sub_specialty IN ('HA Rehabilitation Med', 'HA Geriatric Medicine', 'Palliative Care')
    UNION ALL
    SELECT 'surgeon_department', case_no, sub_specialty
    FROM recent JOIN rarest USING (surgeon, specialty)
)
GROUP BY rule, case_no, found
