SELECT line.moh_dept, month, resident_type, care_class,
       nullif(count(*) FILTER (fact.moh_dept = line.moh_dept), 0) AS admissions
FROM listed_specialties line
JOIN admitted fact ON fact.moh_dept IS NOT NULL
WHERE month LIKE '2021-%' AND resident_type IS NOT NULL AND care_class IS NOT NULL
GROUP BY line.moh_dept, ROLLUP ((month, resident_type, care_class))
