SELECT load_seq, case_no, visit_date, visit_no, visit_time, ext_pat_id, status, prelim_flag
FROM soc_visits
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no, visit_date, visit_no)
