WITH cells AS (
    SELECT 'admissions' AS table_name, * FROM (
        UNPIVOT (SELECT strftime(adm_date, '%Y-%m') AS month, COLUMNS(*) IS NULL FROM admissions)
        ON COLUMNS(* EXCLUDE month) INTO NAME column_name VALUE is_missing
    )
    UNION ALL SELECT 'discharges', * FROM (
        UNPIVOT (SELECT strftime(disch_date, '%Y-%m') AS month, COLUMNS(*) IS NULL FROM discharges)
        ON COLUMNS(* EXCLUDE month)
    )
    UNION ALL SELECT 'inflight', * FROM (
        UNPIVOT (SELECT strftime(inflight_date, '%Y-%m') AS month, COLUMNS(*) IS NULL FROM inflight)
        ON COLUMNS(* EXCLUDE month)
    )
)
SELECT table_name, month, column_name, count(*) FILTER (is_missing) AS null_count,
       count(*) AS row_count, null_count / row_count AS null_share
FROM cells GROUP BY table_name, month, column_name HAVING null_count > 0
