SELECT line.moh_dept, month, resident_type,
       (sum(death) FILTER (fact.moh_dept = line.moh_dept))::BIGINT AS deaths
FROM listed_specialties line
JOIN discharged fact ON fact.moh_dept IS NOT NULL
WHERE month LIKE '2021-%' AND resident_type IS NOT NULL
GROUP BY line.moh_dept, ROLLUP ((month, resident_type))
