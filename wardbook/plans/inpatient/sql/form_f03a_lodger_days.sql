WITH lodgers AS (
    SELECT month, moh_dept, class_abc AS patient_class,
           CASE WHEN accom_category <> 'OTHER' THEN accom_category ELSE by_ward.label END AS bed_class
    FROM stayed LEFT JOIN codes by_ward ON by_ward.map_name = 'ward_cls' AND by_ward.code = ward
    WHERE month LIKE '2021-%' AND regexp_matches(bed_class, 'A1|B1|B2')
      AND regexp_matches(patient_class, 'B1|B2|C') AND bed_class <> patient_class
)
SELECT line.moh_dept, month, patient_class, bed_class,
       nullif(count(*) FILTER (fact.moh_dept = line.moh_dept), 0) AS patient_days
FROM listed_specialties line
JOIN lodgers fact ON fact.moh_dept IS NOT NULL
GROUP BY line.moh_dept, ROLLUP ((month, patient_class, bed_class))
