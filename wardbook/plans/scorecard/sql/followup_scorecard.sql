WITH followed AS (
    SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, count(*) AS followed
    FROM (
        SELECT min(disch_date) AS day
        FROM tested_discharges
        JOIN followup_visits ON ext_pat_id = ext_pat_no AND visit_date - disch_date BETWEEN 2 AND 119
        WHERE disch_date >= DATE '2018-12-01'
        GROUP BY case_no
    )
    GROUP BY ALL
),
eligible AS (
    SELECT year(disch_date)::INT AS year, quarter(disch_date)::INT AS quarter, count(*) AS eligible
    FROM followup_discharges
    WHERE disch_date >= DATE '2018-12-01' AND regexp_matches(adm_type, 'EM|SD|DI|EL|SO|TA')
      AND NOT EXISTS (FROM codes WHERE map_name = 'excluded_outcome' AND code = discharge_type_text)
      AND NOT EXISTS (FROM codes WHERE map_name = 'excluded_referrer' AND code = referring_hospital_text)
    GROUP BY ALL
)
SELECT year, quarter, f.followed, e.eligible, f.followed / e.eligible AS rate
FROM followed f FULL JOIN eligible e USING (year, quarter)
