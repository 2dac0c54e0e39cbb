SELECT load_seq, case_no, operation_date, setting, specialty, operation_table, pat_class,
       resident_type, theatre_seconds / 60 AS theatre_minutes
FROM operated
