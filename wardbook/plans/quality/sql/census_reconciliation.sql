WITH stays AS (
    SELECT case_no, adm_date, disch_date FROM inpatient_discharges WHERE adm_date <= disch_date
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
),
nightly AS (
    SELECT case_no, count(prelim_flag) AS census_rows
    FROM (
        SELECT case_no, unnest(range(adm_date, disch_date, INTERVAL 1 DAY))::DATE AS inflight_date
        FROM stays
    )
    LEFT JOIN inflight USING (case_no, inflight_date)
    GROUP BY case_no, inflight_date
)
SELECT * FROM (
    SELECT case_no, count(census_rows)::INT AS nights,
           count(*) FILTER (census_rows = 0) AS missing_nights,
           coalesce(sum(census_rows - 1) FILTER (census_rows > 1), 0)::BIGINT AS repeated_rows,
           (SELECT count(*) FROM inflight WHERE case_no = stays.case_no)
               - coalesce(sum(census_rows), 0)::BIGINT AS stray_rows,
           (SELECT count(*) FROM admissions WHERE case_no = stays.case_no) AS admission_rows
    FROM stays LEFT JOIN nightly USING (case_no)
    GROUP BY stays.case_no
)
WHERE missing_nights > 0 OR repeated_rows > 0 OR stray_rows > 0 OR admission_rows <> 1
