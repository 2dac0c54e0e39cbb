SELECT form, year(visit_date)::INT AS year, telehealth, age_group, sex, race, count(*) AS visits
FROM (
    SELECT 'F35' AS form, visit_date, telehealth, age_group, sex, race
    FROM attended WHERE visit_tag = 'New'
    UNION ALL
    SELECT 'F36', visit_date, NULL,
           CASE WHEN age < 1 THEN '< 1' WHEN age < 5 THEN '1-4' WHEN age >= 85 THEN '85+'
                ELSE (age // 5 * 5) || '-' || (age // 5 * 5 + 4) END, sex, race
    FROM seen_urgently
)
WHERE visit_date IS NOT NULL AND age_group || sex || race IS NOT NULL
GROUP BY form, year, ROLLUP ((telehealth, age_group, sex, race))
