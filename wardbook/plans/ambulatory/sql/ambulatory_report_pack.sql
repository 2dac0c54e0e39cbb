SELECT month,
       count(*) FILTER (setting = 'day') AS day_procedures,
       count(*) FILTER (setting = 'day' AND is_first) AS day_episodes,
       count(*) FILTER (setting = 'inpatient') AS inpatient_procedures,
       count(*) FILTER (visit_tag = 'New') AS new_visits,
       count(*) FILTER (visit_tag = 'Repeat') AS repeat_visits,
       count(*) FILTER (telehealth = 'TeleHealth') AS telehealth_visits,
       count(urgent) AS urgent_visits
FROM (
    SELECT month, setting, load_seq = min(load_seq) OVER (PARTITION BY case_no, setting) AS is_first
    FROM operated WHERE month >= '2021-01' AND setting IS NOT NULL
    UNION ALL BY NAME SELECT month, visit_tag, telehealth FROM attended WHERE month LIKE '2021-%'
    UNION ALL BY NAME SELECT month, 1 AS urgent FROM seen_urgently WHERE month >= '2021-01'
)
GROUP BY ROLLUP (month)
