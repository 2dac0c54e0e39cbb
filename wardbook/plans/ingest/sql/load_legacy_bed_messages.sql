SELECT message_id, segment_no, site_id, msg_date, ward, class, bis, occupied, bor, rep_index
FROM mail_lines JOIN unstored_mails USING (message_id)
WHERE layout = 'old' AND class IS NOT NULL
