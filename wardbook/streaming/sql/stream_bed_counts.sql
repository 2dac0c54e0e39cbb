SELECT site_id, msg_date, class, message_id, sum(bis)::BIGINT AS bis,
       coalesce(sum(occupied), 0)::BIGINT AS occupied
FROM mail_lines
WHERE class IS NOT NULL AND message_id IN (
    SELECT first(message_id ORDER BY sent_at, message_id) FROM bed_messages
    GROUP BY site_id, sent_at::DATE
)
GROUP BY ALL
