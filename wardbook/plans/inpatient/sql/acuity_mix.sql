WITH report AS (
    SELECT acuity, month, count(*) AS patient_days, count(DISTINCT case_no) AS cases
    FROM stayed WHERE month LIKE '2021-%' AND acuity IS NOT NULL
    GROUP BY CUBE (acuity, month)
)
SELECT line.*, line.patient_days / total.patient_days AS share,
       printf('%.1f%%', round_even(1000 * line.patient_days / total.patient_days, 0) / 10) AS share_text,
       CASE WHEN line.acuity IS NOT NULL AND line.month IS NOT NULL
            THEN round_even(10 * line.patient_days / line.cases, 0) / 10 END AS alos
FROM report line
JOIN report total ON total.acuity IS NULL AND total.month IS NOT DISTINCT FROM line.month
