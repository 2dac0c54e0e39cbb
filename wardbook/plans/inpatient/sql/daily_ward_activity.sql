SELECT sheet, strftime(dated, '%Y-%m') AS month, ward, day(dated)::INT AS day, count(*) AS row_count
FROM (
    SELECT 'discharges' AS sheet, disch_date AS dated, nrs_ou AS ward FROM inpatient_discharges
    UNION ALL SELECT 'census', inflight_date, ward FROM inflight
)
WHERE year(dated) = 2021 AND ward IS NOT NULL
GROUP BY sheet, month, CUBE (ward, day)
