SELECT message_id, segment_no, site_id, msg_date,
       CASE WHEN segment_no = 3 THEN 'Ward 3' ELSE ward END AS ward, class, bis, occupied, bor, rep_index
FROM mail_lines JOIN unstored_mails USING (message_id)
WHERE layout = 'new' AND class IS NOT NULL
