SELECT case_no, ext_pat_no, disch_date, min(visit_date) AS followup_date,
       (followup_date - disch_date)::INT AS gap_days
FROM followup_discharges
JOIN followup_visits ON ext_pat_id = ext_pat_no AND visit_date - disch_date BETWEEN 2 AND 119
GROUP BY case_no, ext_pat_no, disch_date
