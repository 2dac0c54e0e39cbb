WITH sourced AS (
    SELECT month, pat_class, telehealth,
           CASE WHEN referral_type IN ('Direct Access G', 'Direct Access GP', 'Pte Practitione')
                THEN ['GP', 'Not Applicable']
                WHEN referral_type = 'Pte Hospital' THEN ['Private Hospitals', 'Not Applicable']
                WHEN referral_type = 'Step-Down Care' THEN ['Others', 'Not Applicable']
                ELSE [source.label, detail.label] END AS origin
    FROM attended
    LEFT JOIN codes source ON source.map_name = 'f04_source' AND source.code = referral_hospital
    LEFT JOIN codes detail ON detail.map_name = 'f04_specific' AND detail.code = referral_hospital
)
SELECT code AS form_line, month, count(*) FILTER (levels = origin || [pat_class, telehealth]) AS visits
FROM sourced JOIN codes ON map_name = 'f04_line'
WHERE month LIKE '2021-%' AND origin[1] || origin[2] || pat_class IS NOT NULL
GROUP BY code, ROLLUP (month)
