, facet_long AS (
  SELECT election_date, 'party_cd' AS dimension, trim(party_cd, ' ') AS value FROM turnout
  UNION ALL SELECT election_date, 'race_code', trim(race_code, ' ') FROM turnout
  UNION ALL SELECT election_date, 'ethnic_code', trim(ethnic_code, ' ') FROM turnout
  UNION ALL SELECT election_date, 'sex_code', trim(sex_code, ' ') FROM turnout
  UNION ALL SELECT election_date, 'age_group', trim(age_group, ' ') FROM turnout
), facets AS (
  SELECT election_date, dimension, value,
         CAST(row_number() OVER (PARTITION BY election_date, dimension ORDER BY value) AS INTEGER) AS position
  FROM (SELECT DISTINCT election_date, dimension, value FROM facet_long WHERE value IS NOT NULL AND value <> '')
), dim_names AS (
  SELECT * FROM (VALUES ('party_cd', 'party'), ('race_code', 'race'), ('ethnic_code', 'ethnicity'),
                        ('sex_code', 'sex'), ('age_group', 'age')) AS t(dimension, label_dimension)
), labels AS (
  SELECT dimension, code, min(label) AS label FROM code_labels GROUP BY dimension, code
)
SELECT f.election_date, f.dimension, f.value, f.position, coalesce(l.label, f.value) AS label
FROM facets f JOIN dim_names d ON f.dimension = d.dimension
LEFT JOIN labels l ON l.dimension = d.label_dimension AND l.code = f.value
UNION ALL
SELECT e.election_date, d.dimension, 'All', 0, 'All'
FROM (SELECT DISTINCT election_date FROM turnout) e CROSS JOIN dim_names d
