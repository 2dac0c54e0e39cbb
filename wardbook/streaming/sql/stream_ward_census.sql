SELECT ward, inflight_date, count(*) AS census_rows, count(DISTINCT case_no) AS cases,
       bool_or(prelim_flag = 'Y') AS preliminary
FROM inflight WHERE ward IS NOT NULL AND inflight_date IS NOT NULL GROUP BY ALL
