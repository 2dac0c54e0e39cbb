SELECT sheet, visit_tag, clinical_dept, sub_specialty, clinic, pat_class, month, count(*) AS visits
FROM (
    SELECT 'dept' AS sheet, visit_tag, clinical_dept, sub_specialty, clinic, pat_class, month
    FROM attended WHERE clinical_dept IS NOT NULL AND sub_specialty IS NOT NULL
    UNION ALL SELECT 'tag', visit_tag, NULL, NULL, clinic, pat_class, month FROM attended
    UNION ALL SELECT 'clinic', NULL, NULL, NULL, clinic, pat_class, month FROM attended
)
WHERE month LIKE '2021-%' AND clinic IS NOT NULL AND pat_class IS NOT NULL
GROUP BY sheet, CUBE ((visit_tag, clinical_dept, sub_specialty, clinic, pat_class), month)
