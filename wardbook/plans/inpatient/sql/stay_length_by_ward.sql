WITH days AS (
    SELECT ward, month, count(*) AS patient_days FROM stayed
    WHERE month LIKE '2021-%' AND ward IS NOT NULL GROUP BY CUBE (ward, month)
),
ended AS (
    SELECT nrs_ou AS ward, month, count(*) AS discharges FROM discharged
    WHERE month LIKE '2021-%' GROUP BY CUBE (nrs_ou, month)
)
SELECT coalesce(d.ward, e.ward) AS ward, coalesce(d.month, e.month) AS month, patient_days, discharges,
       round_even(10 * patient_days / discharges, 0) / 10 AS alos
FROM days d
FULL JOIN ended e ON d.ward IS NOT DISTINCT FROM e.ward AND d.month IS NOT DISTINCT FROM e.month
