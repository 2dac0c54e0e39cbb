SELECT sheet, label, month, count(*) AS admissions
FROM (
    SELECT 'ward' AS sheet, ward AS label, month FROM admitted
    UNION ALL SELECT 'paying', paying_status, month FROM admitted
)
WHERE month LIKE '2021-%'
GROUP BY sheet, CUBE (label, month)
