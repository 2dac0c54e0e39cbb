SELECT dept_name, month, admit_type, admit_sub_type, count(*) AS admissions
FROM admitted
WHERE month LIKE '2021-%' AND regexp_matches(adm_type, 'EM|SD|DI|EL') AND dept_name IS NOT NULL
GROUP BY CUBE (dept_name, (month, admit_type, admit_sub_type))
