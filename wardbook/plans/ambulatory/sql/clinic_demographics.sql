SELECT visit_tag, telehealth, age_group, sex, race, month, count(*) AS visits
FROM attended
WHERE month LIKE '2021-%' AND age_group || sex || race IS NOT NULL
GROUP BY CUBE ((visit_tag, telehealth, age_group, sex, race), month)
