SELECT sheet, program, dept_name, patient_class, month, count(*) AS patient_days
FROM (
    SELECT 'dept' AS sheet, program, dept_name, NULL AS patient_class, month FROM stayed
    UNION ALL SELECT 'class', program, dept_name, class_abc, month FROM stayed
    UNION ALL SELECT 'care', program, dept_name, care_class, month FROM stayed
)
WHERE month LIKE '2021-%' AND program IS NOT NULL AND dept_name IS NOT NULL
  AND (sheet = 'dept' OR patient_class IS NOT NULL)
GROUP BY sheet, CUBE ((program, dept_name, patient_class), month)
