SELECT load_seq, case_no, visit_date, visit_tag, telehealth, clinic, age_group, pat_class,
       resident_moh, referral_group
FROM attended
