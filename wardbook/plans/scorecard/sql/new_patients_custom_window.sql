SELECT setting, program, count(ext_pat_id) AS new_patients
FROM programs
LEFT JOIN (
    SELECT setting, program, ext_pat_id FROM program_contacts
    WHERE is_entry AND day BETWEEN DATE '2021-10-01' AND DATE '2021-12-31'
    EXCEPT
    SELECT setting, program, ext_pat_id FROM program_contacts
    WHERE day BETWEEN DATE '2018-01-01' AND DATE '2021-09-30'
) USING (setting, program)
GROUP BY ALL
