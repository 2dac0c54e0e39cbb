SELECT case_no, c, adm_date, adm_time, adm_cls, adm_nrs_ou, disch_date, disch_time, current_ward
FROM inpatient_admissions
WHERE strftime(adm_date, '%Y-%m') = '2021-12' AND regexp_matches(adm_type, 'EM|SD|DI|EL')
  AND NOT regexp_matches(disch_nrs_ou, 'LWEDTU|LWASW|LWDSW')
