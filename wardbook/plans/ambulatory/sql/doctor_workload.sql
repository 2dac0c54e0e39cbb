SELECT sheet, doctor, mcr_no, detail, month, count(*) AS workload
FROM (
    SELECT setting || '_surgery' AS sheet, surgeon AS doctor, surgeon_mcr_no AS mcr_no,
           NULL AS detail, month
    FROM operated WHERE setting IS NOT NULL AND surgeon IS NOT NULL
    UNION ALL
    SELECT 'anaesthesia', NULL, anaesthetist_mcr_no, pat_class, month
    FROM operated WHERE pat_class IS NOT NULL
    UNION ALL
    SELECT 'clinic', attn_phy, attn_mcr, visit_tag, month
    FROM attended WHERE attn_phy IS NOT NULL AND month <= '2021-12'
    UNION ALL
    SELECT 'urgent_care', att_phy_name, att_phy_mcr_no, NULL, month
    FROM seen_urgently WHERE att_phy_name IS NOT NULL
)
WHERE month >= '2021-01' AND mcr_no IS NOT NULL
GROUP BY sheet, CUBE ((doctor, mcr_no, detail), month)
