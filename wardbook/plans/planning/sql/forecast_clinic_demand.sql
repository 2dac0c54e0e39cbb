WITH daily AS (
    SELECT trt_ou_id, sub_specialty, visit_date AS day, count(*) AS visits FROM attended
    WHERE year(visit_date) BETWEEN 2018 AND 2021 AND trt_ou_id IS NOT NULL AND sub_specialty IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT range::DATE AS day, isodow(range) AS weekday, day - DATE '2018-01-01' AS x
    FROM range(DATE '2018-01-01', DATE '2022-01-29', INTERVAL 1 DAY)
),
fitted AS (
    SELECT trt_ou_id, sub_specialty, weekday, avg(coalesce(visits, 0)) AS weekday_mean,
           regr_slope(coalesce(visits, 0), x) AS slope, regr_intercept(coalesce(visits, 0), x) AS intercept
    FROM (FROM (SELECT DISTINCT trt_ou_id, sub_specialty FROM daily), calendar WHERE year(day) < 2022)
    LEFT JOIN daily USING (trt_ou_id, sub_specialty, day)
    GROUP BY ALL
)
SELECT trt_ou_id, sub_specialty, day AS forecast_date,
       greatest(intercept + slope * x, 0) AS expected_visits, weekday_mean
FROM fitted JOIN calendar USING (weekday) WHERE year(day) = 2022
