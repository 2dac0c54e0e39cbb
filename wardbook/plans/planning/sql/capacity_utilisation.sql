WITH activity (resource, unit, room, discipline, day, sessions, capacity, used, no_shows) AS (
    SELECT resource, unit, room, discipline, session_date, 1, coalesce(capacity, 0), 0, 0
    FROM planned_sessions
    WHERE resource = 'clinic'
       OR resource = 'theatre' AND unit IN ('Day Surgery OT', 'Main Operating Theatre')
    UNION ALL
    SELECT 'theatre', treatment_ou, treatment_rm, specialty, operation_date, 0, 0,
           coalesce(theatre_seconds, 0) / 60, 0
    FROM in_theatre WHERE operation_date < DATE '2022-01-01'
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
    UNION ALL
    SELECT 'clinic', trt_ou_id, NULL, sub_specialty, visit_date, 0, 0,
           (status IS DISTINCT FROM 'P')::INT, (status IS NOT DISTINCT FROM 'P')::INT
    FROM soc_visits
    WHERE trt_cat IS DISTINCT FROM 'NC'
      AND visit_type IN ('FV', 'RV', 'FW', 'RW', 'DF', 'DR', 'FD', 'RD')
)
SELECT sheet, unit, detail, strftime(day, '%Y-%m') AS month, sum(sessions)::BIGINT AS sessions,
       sum(capacity)::BIGINT AS capacity, sum(used) AS used, sum(no_shows)::BIGINT AS no_shows,
       sum(used) / nullif(sum(capacity), 0) AS utilisation
FROM (
    SELECT *, resource || '_discipline' AS sheet, discipline AS detail FROM activity
    UNION ALL
    SELECT *, 'theatre_room', room FROM activity WHERE resource = 'theatre'
)
WHERE day < DATE '2022-01-01' AND unit IS NOT NULL AND detail IS NOT NULL
GROUP BY sheet, unit, month, ROLLUP (detail)
