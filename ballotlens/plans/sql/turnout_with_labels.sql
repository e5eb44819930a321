, labels AS (
  SELECT dimension, code, min(label) AS label FROM code_labels GROUP BY dimension, code
)
SELECT t.*,
  CASE WHEN trim(t.party_cd, ' ') IS NULL OR trim(t.party_cd, ' ') IN ('', 'All') THEN 'All'
       ELSE coalesce((SELECT label FROM labels WHERE dimension = 'party' AND code = trim(t.party_cd, ' ')), trim(t.party_cd, ' ')) END AS party_label,
  CASE WHEN trim(t.race_code, ' ') IS NULL OR trim(t.race_code, ' ') IN ('', 'All') THEN 'All'
       ELSE coalesce((SELECT label FROM labels WHERE dimension = 'race' AND code = trim(t.race_code, ' ')), trim(t.race_code, ' ')) END AS race_label,
  CASE WHEN trim(t.ethnic_code, ' ') IS NULL OR trim(t.ethnic_code, ' ') IN ('', 'All') THEN 'All'
       ELSE coalesce((SELECT label FROM labels WHERE dimension = 'ethnicity' AND code = trim(t.ethnic_code, ' ')), trim(t.ethnic_code, ' ')) END AS ethnicity_label,
  CASE WHEN trim(t.sex_code, ' ') IS NULL OR trim(t.sex_code, ' ') IN ('', 'All') THEN 'All'
       ELSE coalesce((SELECT label FROM labels WHERE dimension = 'sex' AND code = trim(t.sex_code, ' ')), trim(t.sex_code, ' ')) END AS sex_label,
  CASE WHEN trim(t.age_group, ' ') IS NULL OR trim(t.age_group, ' ') IN ('', 'All') THEN 'All'
       ELSE coalesce((SELECT label FROM labels WHERE dimension = 'age' AND code = trim(t.age_group, ' ')), trim(t.age_group, ' ')) END AS age_label
FROM turnout t
