SELECT sheet, label, month, count(*) FILTER (counted) AS discharges
FROM (
    SELECT 'ward' AS sheet, nrs_ou AS label, month, true AS counted FROM discharged
    UNION ALL
    SELECT 'within_24h', nrs_ou, month, discharge_w_in_24_hrs = 'X' FROM discharged
    UNION ALL
    SELECT 'outcome', discharge_type_text, month, true FROM discharged
    WHERE discharge_w_in_24_hrs IS DISTINCT FROM 'X'
)
WHERE month LIKE '2021-%' AND label IS NOT NULL
GROUP BY sheet, CUBE (label, month)
