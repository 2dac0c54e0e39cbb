SELECT visit_tag, clinical_dept, sub_specialty, telehealth, referral_type, referral_hospital,
       pat_class, count(*) AS visits
FROM attended
WHERE month = '2021-12'
  AND clinical_dept || sub_specialty || referral_type || referral_hospital || pat_class IS NOT NULL
GROUP BY CUBE ((visit_tag, clinical_dept, sub_specialty, telehealth),
               (referral_type, referral_hospital, pat_class))
