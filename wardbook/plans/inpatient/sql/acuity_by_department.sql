WITH cells AS (
    SELECT acuity, dept_name, month, count(*) AS days, count(DISTINCT case_no) AS cases
    FROM stayed WHERE month LIKE '2021-%' AND acuity IS NOT NULL AND dept_name IS NOT NULL
    GROUP BY ALL
),
report AS (
    SELECT acuity, dept_name, month, sum(days)::BIGINT AS days, sum(cases) AS cases
    FROM cells GROUP BY ROLLUP (acuity, dept_name), ROLLUP (month)
)
SELECT line.acuity, line.dept_name, total.month, coalesce(cell.days, 0) AS patient_days,
       patient_days / total.days AS share,
       CASE WHEN line.acuity IS NOT NULL AND total.month IS NOT NULL
            THEN round_even(10 * cell.days / cell.cases, 0) / 10 END AS alos
FROM (SELECT DISTINCT acuity, dept_name FROM report) line
JOIN report total ON total.acuity IS NULL
LEFT JOIN report cell
  ON (cell.acuity, cell.dept_name, cell.month) IS NOT DISTINCT FROM (line.acuity, line.dept_name, total.month)
