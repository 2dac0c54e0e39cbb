SELECT case_no, adm_date, ward, admit_type, admit_sub_type, paying_status, care_class,
       resident_type, moh_dept
FROM admitted
