SELECT case_no, operation_date, sub_specialty, treatment_ou, surgeon, surgeon_mcr_no
FROM in_theatre
WHERE operation_date >= DATE '2021-01-01'
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
    AND sub_specialty IN ('HA Rehabilitation Med', 'HA Geriatric Medicine', 'Palliative Care')
