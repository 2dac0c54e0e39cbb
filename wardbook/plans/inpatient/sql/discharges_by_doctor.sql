SELECT discharge_physician_name AS doctor, month, count(*) AS discharges
FROM discharged
WHERE month LIKE '2021-%' AND doctor IS NOT NULL
GROUP BY CUBE (doctor, month)
