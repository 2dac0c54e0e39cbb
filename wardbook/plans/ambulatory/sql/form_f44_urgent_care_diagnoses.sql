SELECT pri_diag_code, year(visit_date)::INT AS year, count(*) AS visits
FROM seen_urgently
WHERE pri_diag_code IS NOT NULL AND visit_date IS NOT NULL
GROUP BY CUBE (pri_diag_code, year)
