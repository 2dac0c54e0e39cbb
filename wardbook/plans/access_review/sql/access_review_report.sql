SELECT category, count(*) FILTER (status = 'Pending Review') AS pending,
       count(*) FILTER (status = 'Reviewed') AS reviewed, count(*) AS total,
       1 - pending / nullif(total, 0) AS completion,
       printf('%.1f%%', round_even(1000 * reviewed / nullif(total, 0), 0) / 10) AS completion_text,
       DATE '2022-01-15' AS status_date
FROM owner_files GROUP BY ROLLUP (category)
