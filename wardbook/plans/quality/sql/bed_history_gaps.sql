WITH reported AS (
    SELECT site_id, msg_date, sum(bis)::BIGINT AS beds_before
    FROM bed_status WHERE rep_index = 0 GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(range(min(msg_date), DATE '2022-01-15', INTERVAL 1 DAY))::DATE AS day
    FROM reported GROUP BY site_id
), mailed AS (
    SELECT DISTINCT site_id, sent_at::DATE AS day FROM bed_messages WHERE body IS NOT NULL
)
SELECT c.site_id, min(c.day) AS first_date, max(c.day) AS last_date, count(*)::INT AS missing_days,
       beds_before, beds_before * count(*) AS missing_bed_days, count(m.day) AS mail_days
FROM calendar c
ASOF JOIN reported r ON c.site_id = r.site_id AND c.day >= r.msg_date
LEFT JOIN mailed m ON c.site_id = m.site_id AND c.day = m.day
WHERE c.day > r.msg_date
GROUP BY c.site_id, r.msg_date, beds_before
