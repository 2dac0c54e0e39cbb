SELECT (row_number() OVER (ORDER BY ward NULLS LAST))::INT AS position, ward,
       days[1]::BIGINT AS m01, days[2]::BIGINT AS m02, days[3]::BIGINT AS m03,
       days[4]::BIGINT AS m04, days[5]::BIGINT AS m05, days[6]::BIGINT AS m06,
       days[7]::BIGINT AS m07, days[8]::BIGINT AS m08, days[9]::BIGINT AS m09,
       days[10]::BIGINT AS m10, days[11]::BIGINT AS m11, days[12]::BIGINT AS m12, total
FROM (
    SELECT ward, histogram(month(stay_date)) AS days, count(*) AS total
    FROM stayed WHERE year(stay_date) = 2021 AND ward IS NOT NULL
    GROUP BY ROLLUP (ward)
)
