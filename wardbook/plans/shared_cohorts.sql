-- Cohorts that several statements share. sql_statements.py puts them in front of each statement.
codes AS (
    SELECT * FROM code_maps
    QUALIFY row_number() OVER (PARTITION BY map_name, code ORDER BY entry_no) = 1
),
listed_specialties AS (SELECT code AS moh_dept FROM codes WHERE map_name = 'specialty'),

inpatient_admissions AS (
    SELECT * FROM admissions
    WHERE regexp_matches(adm_type, 'EM|SD|DI|EL|SO|TA') AND adm_status IS DISTINCT FROM 'P'
),
admitted AS (
    SELECT *,
           strftime(adm_date, '%Y-%m') AS month,
           CASE WHEN adm_nrs_ou LIKE 'LW%' AND adm_nrs_ou NOT IN ('LWEDTU', 'LWASW', 'LWDSW')
                THEN adm_nrs_ou ELSE current_ward END AS ward,
           CASE WHEN left(adm_type, 2) IN ('EM', 'DI') THEN 'Emergency'
                WHEN left(adm_type, 2) IN ('EL', 'SD') THEN 'Elective'
                ELSE 'Other Adm Types' END AS admit_type,
           CASE WHEN adm_type = 'EM' AND ref_hosp_1 LIKE '%Intra-Dept referral SOC%'
                THEN 'SOC' ELSE adm_type END AS admit_sub_type,
           CASE WHEN adm_cls IN ('B2', 'B2P', 'C', 'CP') THEN 'Sub' ELSE 'Paying' END AS paying_status,
           CASE WHEN adm_acmd_cat = 'ISO' THEN 'ISO'
                WHEN adm_trt_cat LIKE 'CCU%' THEN 'ICU'
                WHEN adm_trt_cat LIKE 'HD%' THEN 'HD'
                ELSE wish_cls END AS care_class,
           (SELECT label FROM codes WHERE map_name = 'resident_type' AND code = adm_cls) AS resident_type,
           (SELECT label FROM codes WHERE map_name = 'dept_name' AND code = adm_dept_ou) AS dept_name,
           (SELECT label FROM codes WHERE map_name = 'moh_dept_adm' AND code = adm_dept_ou) AS moh_dept
    FROM inpatient_admissions
    WHERE NOT regexp_matches(ward, 'LWEDTU|LWASW|LWDSW')
),

inpatient_discharges AS (
    SELECT * FROM discharges
    WHERE regexp_matches(adm_type, 'EM|SD|DI|EL|SO|TA') AND disch_status IS DISTINCT FROM 'P'
),
discharged AS (
    SELECT *,
           strftime(disch_date, '%Y-%m') AS month,
           (SELECT label FROM codes WHERE map_name = 'dept_name' AND code = dept_ou) AS dept_name,
           (SELECT label FROM codes WHERE map_name = 'program' AND code = dept_ou) AS program,
           (SELECT label FROM codes WHERE map_name = 'moh_dept' AND code = dept_ou) AS moh_dept,
           (SELECT label FROM codes WHERE map_name = 'acuity' AND code = trt_cat) AS acuity,
           (SELECT label FROM codes WHERE map_name = 'resident_type' AND code = disch_class) AS resident_type,
           abc.label AS class_abc,
           CASE WHEN left(nrs_ou, 3) IN ('LW8', 'LW9') THEN 'ISO'
                WHEN trt_cat LIKE 'HD%' THEN 'HD'
                WHEN trt_cat LIKE 'CCU%' THEN 'ICU'
                ELSE abc.label END AS care_class,
           CASE WHEN referring_hospital_text LIKE '%Intra-Dept referral A&E%' THEN 'Intra-A&E'
                WHEN referring_hospital_text LIKE '%Intra-Dept referral SOC%' THEN 'Intra-SOC'
                WHEN referring_hospital_text LIKE '%Tarnwick University Hospital%' THEN 'TUH'
                WHEN referring_hospital_text LIKE '%Hospital%' THEN 'Other inter-Hosp trf'
                ELSE 'Others' END AS referral_group,
           CASE WHEN discharge_type_text LIKE 'Death%' THEN 1 ELSE 0 END AS death
    FROM inpatient_discharges
    LEFT JOIN codes abc ON abc.map_name = 'class_abc' AND abc.code = disch_class
    WHERE NOT regexp_matches(nrs_ou, 'LWEDTU|LWASW|LWDSW')
),

stayed AS (
    SELECT *,
           strftime(stay_date, '%Y-%m') AS month,
           (SELECT label FROM codes WHERE map_name = 'acuity' AND code = trt_cat) AS acuity,
           (SELECT label FROM codes WHERE map_name = 'dept_name' AND code = dept_ou) AS dept_name,
           (SELECT label FROM codes WHERE map_name = 'program' AND code = dept_ou) AS program,
           (SELECT label FROM codes WHERE map_name = 'moh_dept' AND code = dept_ou) AS moh_dept,
           (SELECT label FROM codes WHERE map_name = 'resident_type' AND code = class) AS resident_type,
           abc.label AS class_abc,
           CASE WHEN accom_category = 'ISO' THEN 'ISO'
                WHEN trt_cat LIKE 'CCU%' THEN 'ICU'
                WHEN trt_cat LIKE 'HD%' THEN 'HD' END AS special_care,
           coalesce(special_care, abc.label) AS care_class,
           coalesce(special_care, moh.label) AS care_class_moh
    FROM (
        SELECT case_no, inflight_date AS stay_date, 'census' AS origin, ext_pat_id, los, ward,
               dept_ou, class, trt_cat, accom_category
        FROM inflight
        UNION ALL
        SELECT case_no, disch_date, 'same_day', ext_pat_id, 1, disch_nrs_ou,
               disch_dept_ou, disch_cls, adm_trt_cat, adm_acmd_cat
        FROM inpatient_admissions WHERE adm_date = disch_date
    )
    LEFT JOIN codes abc ON abc.map_name = 'class_abc' AND abc.code = class
    LEFT JOIN codes moh ON moh.map_name = 'class_moh' AND moh.code = class
    WHERE ward IS NULL OR ward NOT IN ('LWEDTU', 'LWASW')
),

reported_beds AS (
    SELECT msg_date, strftime(msg_date, '%Y-%m') AS month, class, bis,
           (SELECT label FROM codes WHERE map_name = 'nrs_ou' AND code = bed_status.ward) AS ward
    FROM bed_status WHERE rep_index = 0
),

operated AS (
    SELECT *,
           strftime(operation_date, '%Y-%m') AS month,
           CASE WHEN adm_type IN ('DS', 'ES', 'DO') THEN 'day'
                WHEN adm_type IN ('DI', 'SD', 'EM', 'EL') THEN 'inpatient' END AS setting,
           CASE WHEN sub_specialty IN ('Fast General Surgery', 'Chronic General Surgery')
                THEN 'General Surgery'
                WHEN sub_specialty IN ('HA General Orthopaedic', 'HA Adult Reconstruction')
                THEN 'Orthopaedic'
                ELSE sub_specialty END AS specialty,
           CASE WHEN optable LIKE 'M%' THEN 'Minor Surgical Procedures'
                ELSE nullif(left(optable, 1), '') END AS operation_table,
           CASE WHEN abc.label = 'A1' THEN 'Private' ELSE abc.label END AS pat_class,
           (SELECT label FROM codes WHERE map_name = 'resident_type' AND code = cls) AS resident_type,
           CASE WHEN regexp_full_match(ot_begin_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND regexp_full_match(ot_end_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN (date_diff('second', try_cast(ot_begin_time AS TIME), try_cast(ot_end_time AS TIME))
                      + 86400) % 86400 + 15 * 60 END AS theatre_seconds
    FROM surgeries
    LEFT JOIN codes abc ON abc.map_name = 'class_abc' AND abc.code = cls
),
in_theatre AS (
    SELECT * FROM operated
    WHERE treatment_ou IN ('Day Surgery OT', 'Main Operating Theatre')
      AND (adm_type IS NULL OR adm_type NOT IN ('DO', 'ES'))
),

attended AS (
    SELECT *,
           strftime(visit_date, '%Y-%m') AS month,
           CASE WHEN visit_type IN ('FV', 'FW', 'DF', 'FD') THEN 'New' ELSE 'Repeat' END AS visit_tag,
           CASE WHEN visit_type IN ('DF', 'FD', 'DR', 'RD') THEN 'TeleHealth'
                ELSE 'Not TeleHealth' END AS telehealth,
           CASE WHEN attn_mcr IN (SELECT code FROM codes WHERE map_name = 'cardiologist')
                THEN 'Cardiology (I-Care)'
                WHEN attn_mcr IN (SELECT code FROM codes WHERE map_name = 'psychiatrist')
                 AND sub_specialty_id = 'LSCHRO' THEN 'Psych Medicine (I-Care)'
                ELSE trt_ou END AS clinic,
           CASE WHEN age < 1 THEN '< 1' WHEN age < 5 THEN '1-4' WHEN age >= 85 THEN '85+'
                ELSE (age // 5 * 5) || '-' || (age // 5 * 5 + 4) END AS age_group,
           CASE WHEN abc.label IN ('A1', 'Class A') THEN 'Private'
                WHEN abc.label = 'Subsidized' THEN 'Subsidised'
                ELSE abc.label END AS pat_class,
           (SELECT label FROM codes WHERE map_name = 'resident_moh' AND code = class) AS resident_moh,
           CASE WHEN referral_type LIKE '%Poly%' THEN 'Polyclinics'
                WHEN referral_hospital LIKE '%Tarnwick University Hospital%' THEN 'TUH'
                WHEN regexp_matches(referral_type, 'GP|CommHlth Assist|Pte Practitione') THEN 'GP'
                ELSE 'Others' END AS referral_group
    FROM soc_visits
    LEFT JOIN codes abc ON abc.map_name = 'class_abc' AND abc.code = class
    WHERE status IS DISTINCT FROM 'P' AND trt_cat IS DISTINCT FROM 'NC'
      AND visit_type IN ('FV', 'FW', 'DF', 'FD', 'RV', 'RW', 'DR', 'RD')
),

seen_urgently AS (
    SELECT *, strftime(visit_date, '%Y-%m') AS month
    FROM ucc_visits WHERE att_phy_name IS DISTINCT FROM 'CANCELLATION'
),

followup_discharges AS (SELECT * FROM discharges WHERE dept_ou IN ('LSHAGERI', 'LSCHRO', 'LSFAMED')),
tested_discharges AS (
    SELECT * FROM followup_discharges
    QUALIFY row_number() OVER (PARTITION BY ext_pat_no, disch_date ORDER BY load_seq) = 1
),
followup_visits AS (
    SELECT DISTINCT ext_pat_id, visit_date FROM soc_visits
    WHERE regexp_matches(visit_type, 'FV|RV') AND sub_specialty_id IN ('LSHAGERI', 'LSCHRO')
      AND referral_hospital LIKE '%Intra-Dept referral Ward%'
      AND NOT regexp_matches(attn_phy, 'APN|PODIATRIST|PHYSIO|PHARMACIST|PSYCHOLOGIST')
),

programs (setting, program) AS (
    VALUES ('inpatient', 'Fast Program'), ('inpatient', 'Healthy Aging Program'),
           ('inpatient', 'Palliative Program'),
           ('outpatient', 'Chronic Program'), ('outpatient', 'Healthy Aging Program')
),
program_contacts AS (
    SELECT 'inpatient' AS setting, label AS program, ext_pat_id, adm_date AS day, true AS is_entry
    FROM inpatient_admissions JOIN codes ON map_name = 'program' AND code = adm_dept_ou
    UNION
    SELECT 'outpatient', clinical_dept, ext_pat_id, visit_date, regexp_matches(visit_type, 'FV|FW')
    FROM soc_visits
    WHERE status IS DISTINCT FROM 'P' AND trt_cat IS DISTINCT FROM 'NC'
      AND regexp_matches(visit_type, 'FV|RV|FW|RW|DF|DR|FD|RD')
),

consulted AS (
    SELECT *,
           CASE WHEN dept_ou = 'LSCHCACA' THEN dept_ou ELSE treatment_ou END AS unit,
           CASE WHEN regexp_full_match(wait_time, '([01]\d|2[0-3]):[0-5]\d')
                THEN left(wait_time, 2)::INT * 60 + right(wait_time, 2)::INT END AS wait_minutes
    FROM queue_steps
    WHERE visit_type IN ('FV', 'RV') AND service_type = 'Consultation'
      AND regexp_full_match(appt_time, '([01]\d|2[0-3]):[0-5]\d')
      AND regexp_full_match(wait_start_time, '([01]\d|2[0-3]):[0-5]\d')
      AND wait_start_time >= appt_time
),

owner_files AS (
    SELECT *,
           regexp_extract(directory, '[^/]*$') AS category,
           left(file_name, greatest(length(file_name) - 5, 0)) AS owner,
           'https:' || directory || '/' || file_name AS url,
           CASE WHEN date_trunc('second', created_at) = date_trunc('second', modified_at)
                THEN 'Pending Review' ELSE 'Reviewed' END AS status
    FROM review_files WHERE owner <> 'M'
),

mail_segments AS (
    SELECT message_id, segment_no::INT AS segment_no,
           regexp_extract_all(parts[segment_no] || '%', '[^\pZ\t-\r\x{85}]+') AS tokens
    FROM (
        SELECT message_id,
               instr(body, CASE layout WHEN 'old' THEN 'WARD 7' ELSE 'Ward 2' END) AS anchor,
               string_split(substr(body, anchor), '%') AS parts,
               unnest(range(1, least(len(parts), CASE layout WHEN 'old' THEN 24 ELSE 16 END))) AS segment_no
        FROM bed_messages WHERE anchor > 0
    )
),
mail_lines AS (
    SELECT message_id, segment_no, layout, site_id, sent_at::DATE AS msg_date,
           list_filter(range(1, len(tokens)), lambda i: tokens[i] IN ('Ward', 'ICU1', 'ICU2')
                       OR (layout = 'old' AND tokens[i] IN ('WARD', 'ICU')))[1] AS ward_at,
           last_value(tokens[ward_at] || ' ' || tokens[ward_at + 1] IGNORE NULLS)
               OVER (PARTITION BY message_id ORDER BY segment_no) AS ward,
           list_filter(tokens, lambda t: t IN ('A1', 'B1', 'B2', 'C', 'ISO', 'ICU', 'Classless'))[1] AS class,
           try_cast(regexp_extract(tokens[-3], '^\d+') AS INT) AS bis,
           try_cast(regexp_extract(tokens[-2], '^\d{1,9}$') AS INT) AS occupied,
           tokens[-1] AS bor
    FROM mail_segments JOIN bed_messages USING (message_id)
    WHERE regexp_full_match(tokens[-3], '\d{1,9}\D?')
),
unstored_mails AS (
    SELECT message_id,
           least(row_number() OVER (PARTITION BY layout, site_id, sent_at::DATE
                                    ORDER BY sent_at, message_id) - 1, 1)::INT AS rep_index
    FROM bed_messages mail
    WHERE NOT EXISTS (
        SELECT 1 FROM bed_status WHERE site_id = mail.site_id AND msg_date = mail.sent_at::DATE
    )
)
