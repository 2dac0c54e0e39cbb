-- For a discharge table without the two optional columns.
WITH lines (position, part, line) AS (
    VALUES (1, 'Intra-Dept referral A&E', 'Intra-A&E'), (2, 'Intra-Dept referral SOC', 'Intra-SOC'),
           (3, 'Tarnwick University Hospital', 'TUH'), (4, 'Hospital', 'Other inter-Hosp trf'),
           (5, '', 'Others')
), referrers AS (
    SELECT lower(trim(code, ' ')) AS tidied, by_name,
           CASE WHEN label IS NULL THEN NULL
                WHEN by_name IN ('Intra-A&E', 'Intra-SOC', 'TUH') THEN by_name
                WHEN label IN ('Public Hospital', 'Pte Hospital') THEN 'Other inter-Hosp trf'
                ELSE 'Others' END AS expected
    FROM code_maps, (SELECT arg_min(line, position) AS by_name FROM lines WHERE contains(code, part))
    WHERE map_name = 'usual_type'
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY lower(trim(code, ' ')))
), checked AS (
    SELECT strftime(disch_date, '%Y-%m') AS month, case_no, referring_hospital_text AS referrer,
           discharge_type_text AS outcome, by_name, expected,
           (SELECT arg_min(line, position) FROM lines
            WHERE contains(coalesce(referring_hospital_text, ''), part)) AS found
    FROM inpatient_discharges
    LEFT JOIN referrers ON tidied = lower(trim(referring_hospital_text, ' '))
    WHERE disch_date IS NOT NULL
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'finance' AS "check", month, case_no,
           CASE WHEN referrer IS NULL THEN 'no_referrer'
                WHEN expected IS NULL THEN 'unknown_referrer'
                WHEN by_name = expected THEN 'misspelt_referrer'
                ELSE 'misleading_name' END AS reason,
           referrer, found, expected
    FROM checked WHERE found IS DISTINCT FROM expected
    UNION ALL
    SELECT 'survey_exclusion', month, case_no,
           CASE WHEN regexp_matches(outcome, '(?i)mental health|psychiatr') THEN 'outcome'
                WHEN outcome LIKE 'Death%' THEN NULL
                WHEN regexp_matches(referrer, '(?i)mental health|psychiatr') THEN 'referrer' END,
           referrer, outcome, NULL
    FROM checked
)
WHERE reason IS NOT NULL
GROUP BY ALL
