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
)
SELECT * FROM facets
