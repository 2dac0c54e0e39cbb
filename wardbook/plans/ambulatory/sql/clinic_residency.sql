SELECT resident_moh, telehealth, visit_tag, pat_class, month, count(*) AS visits
FROM attended
WHERE month LIKE '2021-%' AND resident_moh IS NOT NULL AND pat_class IS NOT NULL
GROUP BY CUBE ((resident_moh, telehealth, visit_tag, pat_class), month)
