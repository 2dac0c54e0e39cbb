SELECT load_seq, case_no, disch_date, nrs_ou, dept_name, program, moh_dept, class_abc,
       resident_type, acuity, care_class, referral_group, death
FROM discharged
