SELECT unit, month, len(waits) AS consults, waits[-1] AS max_wait,
       waits[(50 * len(waits) + 99) // 100] AS p50, waits[(95 * len(waits) + 99) // 100] AS p95
FROM (
    SELECT unit, strftime(service_date, '%Y-%m') AS month, list_sort(list(wait_minutes)) AS waits
    FROM consulted WHERE unit IS NOT NULL AND service_date IS NOT NULL AND wait_minutes IS NOT NULL
    GROUP BY CUBE (unit, month)
)
