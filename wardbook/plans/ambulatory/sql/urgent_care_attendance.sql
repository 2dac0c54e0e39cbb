SELECT sheet, code, detail, month, count(*) AS visits
FROM (
    SELECT 'arrival' AS sheet, pacs AS code, arrival_mode AS detail, month FROM seen_urgently
    UNION ALL SELECT 'outcome', pacs, case_end_type, month FROM seen_urgently
    UNION ALL SELECT 'diagnosis', pri_diag_code, pri_diag_desc, month FROM seen_urgently
)
WHERE month >= '2021-01' AND code IS NOT NULL AND detail IS NOT NULL
GROUP BY sheet, CUBE ((code, detail), month)
