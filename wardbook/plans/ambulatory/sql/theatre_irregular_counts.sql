SELECT surgeon, surgeon_mcr_no, sub_specialty, treatment_ou, month, count(*) AS cases
FROM (
    SELECT * FROM in_theatre WHERE operation_date >= DATE '2021-01-01'
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY case_no)
)
WHERE sub_specialty IN ('HA Rehabilitation Med', 'HA Geriatric Medicine', 'Palliative Care')
  AND surgeon IS NOT NULL AND surgeon_mcr_no IS NOT NULL
GROUP BY CUBE ((surgeon, surgeon_mcr_no, sub_specialty, treatment_ou), month)
