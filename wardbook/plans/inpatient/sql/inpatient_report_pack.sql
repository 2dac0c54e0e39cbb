SELECT *, patient_days / nullif(bed_days, 0) AS occupancy, patient_days / nullif(discharges, 0) AS alos
FROM (
    SELECT month, count(admission) AS admissions, count(death) AS discharges,
           count(*) FILTER (death = 1) AS deaths, count(patient_day) AS patient_days,
           coalesce(sum(bis), 0)::BIGINT AS bed_days
    FROM (
        SELECT printf('2021-%02d', range) AS month FROM range(1, 13)
        UNION ALL BY NAME SELECT month, 1 AS admission FROM admitted
        UNION ALL BY NAME SELECT month, death FROM discharged
        UNION ALL BY NAME SELECT month, ward AS patient_day FROM stayed
        UNION ALL BY NAME SELECT month, bis FROM reported_beds
    )
    WHERE month LIKE '2021-%'
    GROUP BY ROLLUP (month)
)
