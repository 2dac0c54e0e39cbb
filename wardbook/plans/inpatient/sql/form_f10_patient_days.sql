SELECT month, moh_dept, resident_type, care_class_moh AS care_class, count(*) AS patient_days
FROM stayed
WHERE month LIKE '2021-%' AND moh_dept IS NOT NULL AND resident_type IS NOT NULL
  AND care_class_moh IS NOT NULL
GROUP BY month, CUBE (moh_dept, (resident_type, care_class_moh))
