SELECT step_id, service_date, unit, label AS specialty_code, wait_minutes,
       CASE WHEN service_date IS NULL OR ic_number IS NULL OR queue_no IS NULL THEN NULL
            WHEN (SELECT count(*) FROM queue_steps step
                  WHERE step.service_date = consulted.service_date
                    AND step.ic_number = consulted.ic_number AND step.queue_no = consulted.queue_no
                    AND step.service_type IN (SELECT code FROM codes WHERE map_name = 'investigation')
                 ) > 1 THEN 1
            ELSE 2 END AS prior_investigation
FROM consulted JOIN codes ON map_name = 'specialty_code' AND code = unit AND label IS NOT NULL
