WITH sides AS (
    SELECT program, dept_name, class_abc, month, true AS is_day FROM stayed
    UNION ALL SELECT program, dept_name, class_abc, month, false FROM discharged
)
SELECT sheet, program, dept_name, class_abc, month,
       nullif(count(*) FILTER (is_day), 0) AS patient_days,
       nullif(count(*) FILTER (NOT is_day), 0) AS discharges,
       round_even(10 * patient_days / discharges, 0) / 10 AS alos
FROM (
    SELECT 'class' AS sheet, * FROM sides WHERE class_abc IS NOT NULL
    UNION ALL SELECT 'dept', * REPLACE (NULL AS class_abc) FROM sides
)
WHERE month LIKE '2021-%' AND program IS NOT NULL AND dept_name IS NOT NULL
GROUP BY sheet, CUBE ((program, dept_name, class_abc), month)
