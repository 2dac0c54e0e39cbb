WITH runs (added_in_run, first_day, unseen_from) AS (
    VALUES (1, DATE '2018-06-01', DATE '2021-07-15'), (2, DATE '2018-12-01', DATE 'infinity')
)
SELECT case_no, ext_pat_no, disch_date, added_in_run
FROM tested_discharges
JOIN followup_visits ON ext_pat_id = ext_pat_no AND visit_date - disch_date BETWEEN 2 AND 119
JOIN runs ON disch_date >= first_day AND visit_date < unseen_from
QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY added_in_run, disch_date, load_seq) = 1
