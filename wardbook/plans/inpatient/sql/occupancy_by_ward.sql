WITH used AS (
    SELECT ward, month, count(*) AS patient_days FROM stayed
    WHERE month LIKE '2021-%' AND ward IS NOT NULL GROUP BY CUBE (ward, month)
),
available AS (
    SELECT ward, month, sum(bis)::BIGINT AS bed_days FROM reported_beds
    WHERE month LIKE '2021-%' AND ward IS NOT NULL GROUP BY CUBE (ward, month)
)
SELECT coalesce(u.ward, a.ward) AS ward, coalesce(u.month, a.month) AS month, patient_days, bed_days,
       patient_days / nullif(bed_days, 0) AS occupancy,
       coalesce(printf('%.1f%%', round_even(1000 * patient_days / nullif(bed_days, 0), 0) / 10), '')
           AS occupancy_text
FROM used u
FULL JOIN available a ON u.ward IS NOT DISTINCT FROM a.ward AND u.month IS NOT DISTINCT FROM a.month
