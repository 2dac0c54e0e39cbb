WITH slept AS (
    SELECT case_no, inflight_date AS night, min(ward) AS ward
    FROM inflight WHERE inflight_date IS NOT NULL AND ward IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT case_no, ward, min(night) AS first_night, max(night) AS last_night, count(*)::INT AS nights
    FROM (SELECT *, night - (row_number() OVER (PARTITION BY case_no, ward ORDER BY night))::INT AS run FROM slept)
    GROUP BY case_no, ward, run
)
SELECT s.case_no, (row_number() OVER (PARTITION BY s.case_no ORDER BY first_night))::INT AS spell_no,
       s.ward, first_night, last_night, nights, earlier.ward AS from_ward, later.ward AS to_ward
FROM spells s
LEFT JOIN slept earlier ON earlier.case_no = s.case_no AND earlier.night = first_night - 1
LEFT JOIN slept later ON later.case_no = s.case_no AND later.night = last_night + 1
