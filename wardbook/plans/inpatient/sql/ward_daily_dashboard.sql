WITH daily AS (
    SELECT ward, stay_date, count(patient_day) AS days, sum(bis) AS beds, count(discharge) AS ended
    FROM (
        SELECT ward, stay_date, 1 AS patient_day FROM stayed
        UNION ALL BY NAME SELECT ward, msg_date AS stay_date, bis FROM reported_beds
        UNION ALL BY NAME SELECT nrs_ou AS ward, disch_date AS stay_date, 1 AS discharge FROM discharged
    )
    WHERE year(stay_date) = 2021 AND ward IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT ward, unnest(range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 DAY))::DATE AS stay_date
    FROM (SELECT DISTINCT ward FROM daily)
)
SELECT ward, stay_date, coalesce(days, 0) AS patient_days, coalesce(beds, 0)::BIGINT AS bed_days,
       coalesce(ended, 0) AS discharges,
       sum(patient_days) OVER so_far / nullif(sum(bed_days) OVER so_far, 0) AS occupancy_mtd,
       sum(patient_days) OVER so_far / nullif(sum(discharges) OVER so_far, 0) AS alos_mtd
FROM grid LEFT JOIN daily USING (ward, stay_date)
WINDOW so_far AS (PARTITION BY ward, month(stay_date) ORDER BY stay_date)
