SELECT sheet, program, dept_name, resident_type, detail, month, count(*) AS discharges
FROM (
    SELECT 'dept' AS sheet, program, dept_name, NULL AS resident_type, NULL AS detail, month
    FROM discharged
    UNION ALL SELECT 'class', program, dept_name, NULL, class_abc, month FROM discharged
    UNION ALL SELECT 'resident', NULL, dept_name, resident_type, class_abc, month FROM discharged
    UNION ALL SELECT 'care', program, dept_name, NULL, care_class, month FROM discharged
    UNION ALL SELECT 'referral', program, dept_name, NULL, referral_group, month FROM discharged
)
WHERE month LIKE '2021-%' AND dept_name IS NOT NULL AND coalesce(program, resident_type) IS NOT NULL
  AND (sheet = 'dept' OR detail IS NOT NULL)
GROUP BY sheet, CUBE ((program, dept_name, resident_type, detail), month)
