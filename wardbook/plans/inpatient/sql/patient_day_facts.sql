SELECT case_no, stay_date, origin, ext_pat_id, los, ward, acuity, dept_name, program, moh_dept,
       class_abc, resident_type, care_class, care_class_moh
FROM stayed
