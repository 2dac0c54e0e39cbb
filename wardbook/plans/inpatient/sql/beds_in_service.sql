WITH cells AS (
    SELECT sheet, label, month, sum(bis) AS bed_days,
           round_even(sum(bis) / day(last_day(min(msg_date))), 0) AS avg_beds
    FROM (
        SELECT 'class' AS sheet, class AS label, * FROM reported_beds
        UNION ALL SELECT 'ward', ward, * FROM reported_beds
    )
    WHERE month LIKE '2021-%' AND label IS NOT NULL
    GROUP BY ALL
)
SELECT sheet, label, month, sum(bed_days)::BIGINT AS bed_days,
       CASE WHEN month IS NOT NULL THEN sum(avg_beds)::BIGINT END AS avg_beds
FROM cells GROUP BY sheet, CUBE (label, month)
