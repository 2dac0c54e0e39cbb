SELECT step_id, count(load_seq) OVER (PARTITION BY step_id) AS visit_count, case_no, trt_ou,
       CASE WHEN class IN ('SUB', 'SUBP') THEN '1'
            WHEN class IN ('PTRF', 'PTE', 'PTEP', 'NR') THEN '2'
            ELSE class END AS subsidy_code
FROM consulted
LEFT JOIN soc_visits ON status IS DISTINCT FROM 'P' AND visit_date = service_date
                    AND ext_pat_id = ic_number AND trt_ou_id = treatment_ou
QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY load_seq) = 1
