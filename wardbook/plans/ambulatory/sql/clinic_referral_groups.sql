SELECT visit_tag, clinical_dept, sub_specialty, referral_group, pat_class, month, count(*) AS visits
FROM attended
WHERE month LIKE '2021-%' AND clinical_dept || sub_specialty || pat_class IS NOT NULL
GROUP BY CUBE ((visit_tag, clinical_dept, sub_specialty, referral_group, pat_class), month)
