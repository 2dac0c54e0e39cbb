SELECT line.code AS form_line, month,
       count(*) FILTER (line.levels = [resident_moh, telehealth, visit_tag, pat_class]) AS visits
FROM attended JOIN codes line ON line.map_name = 'f12_line'
WHERE month LIKE '2021-%' AND resident_moh IS NOT NULL AND pat_class IS NOT NULL
GROUP BY line.code, ROLLUP (month)
