WITH used AS (
    SELECT CASE accom_category WHEN 'HD' THEN 'ICU' WHEN 'OTHER' THEN 'Classless'
                ELSE accom_category END AS bed_class,
           month, count(*) AS patient_days
    FROM stayed WHERE month LIKE '2021-%' AND accom_category IS NOT NULL
    GROUP BY CUBE (bed_class, month)
),
available AS (
    SELECT class AS bed_class, month, sum(bis)::BIGINT AS bed_days
    FROM reported_beds WHERE month LIKE '2021-%' GROUP BY CUBE (class, month)
),
grid AS (
    SELECT * FROM (SELECT bed_class FROM used UNION SELECT bed_class FROM available),
                  (SELECT DISTINCT month FROM used)
)
SELECT g.bed_class, g.month, patient_days, bed_days,
       CASE WHEN EXISTS (FROM available WHERE bed_class IS NOT DISTINCT FROM g.bed_class)
             AND (NOT EXISTS (FROM used WHERE bed_class IS NOT DISTINCT FROM g.bed_class)
                  OR NOT EXISTS (FROM available WHERE month IS NOT DISTINCT FROM g.month))
            THEN 0 ELSE patient_days / nullif(bed_days, 0) END AS occupancy
FROM grid g
LEFT JOIN used u ON (u.bed_class, u.month) IS NOT DISTINCT FROM (g.bed_class, g.month)
LEFT JOIN available a ON (a.bed_class, a.month) IS NOT DISTINCT FROM (g.bed_class, g.month)
