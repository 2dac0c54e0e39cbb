WITH quarters AS (
    SELECT range::DATE AS first_day FROM range(DATE '2019-01-01', DATE '2022-01-01', INTERVAL 3 MONTH)
),
entrants AS (
    SELECT setting, program, ext_pat_id, date_trunc('quarter', day)::DATE AS first_day
    FROM program_contacts entry
    WHERE is_entry AND NOT EXISTS (
        FROM program_contacts
        WHERE setting = entry.setting AND program = entry.program AND ext_pat_id = entry.ext_pat_id
          AND day < date_trunc('quarter', entry.day)
          AND day >= date_trunc('quarter', entry.day) - INTERVAL 1 YEAR
    )
)
SELECT setting, program, year(first_day)::INT AS year, quarter(first_day)::INT AS quarter,
       count(DISTINCT ext_pat_id) AS new_patients
FROM (FROM programs, quarters) LEFT JOIN entrants USING (setting, program, first_day)
GROUP BY ALL
