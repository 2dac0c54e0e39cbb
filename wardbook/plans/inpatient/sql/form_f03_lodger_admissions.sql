WITH lodgers AS (
    SELECT month, admit_type, wish_cls, adm_acmd_cat, coalesce(moh_dept, label) AS moh_dept
    FROM admitted LEFT JOIN codes ON map_name = 'moh_dept_disch' AND code = disch_dept_ou
    WHERE month LIKE '2021-%' AND regexp_matches(wish_cls, 'B2|C')
      AND regexp_matches(adm_acmd_cat, 'A1|B1|B2') AND wish_cls <> adm_acmd_cat
)
SELECT line.moh_dept, month, admit_type, wish_cls, adm_acmd_cat,
       nullif(count(*) FILTER (fact.moh_dept = line.moh_dept), 0) AS admissions
FROM listed_specialties line
JOIN lodgers fact ON fact.moh_dept IS NOT NULL
GROUP BY line.moh_dept, ROLLUP ((month, admit_type, wish_cls, adm_acmd_cat))
