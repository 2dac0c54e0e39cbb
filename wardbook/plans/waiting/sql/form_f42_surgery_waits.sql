WITH cases AS (
    SELECT case_no, year(operation_date)::INT AS year, quarter(operation_date)::INT AS quarter,
           specialty, booking_date, operation_date, exclusion_reason,
           CASE WHEN exclusion_reason IS NOT NULL THEN 'excluded'
                WHEN booking_date IS NULL OR booking_date > operation_date THEN 'invalid'
                ELSE 'reported' END AS status,
           CASE WHEN status = 'reported' THEN (operation_date - booking_date)::INT END AS wait_days
    FROM (
        SELECT * FROM operated WHERE operation_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY operation_date, load_seq) = 1
    )
    JOIN (
        SELECT case_no, min(booking_date) AS booking_date,
               last(exclusion_reason ORDER BY booking_id) AS exclusion_reason
        FROM surgery_bookings GROUP BY case_no
    ) USING (case_no)
)
SELECT *, count(wait_days) OVER peers AS quarter_cases,
       quantile_cont(wait_days::DOUBLE, 0.50) OVER peers AS p50_days,
       quantile_cont(wait_days::DOUBLE, 0.95) OVER peers AS p95_days
FROM cases WINDOW peers AS (PARTITION BY year, quarter)
