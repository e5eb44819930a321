, earlier AS (
  SELECT * FROM turnout WHERE election_date = '2020-11-03'
), later AS (
  SELECT * FROM turnout WHERE election_date = '2024-11-05'
)
SELECT CASE WHEN a.election_date IS NULL THEN b.county_desc ELSE a.county_desc END AS county_desc,
       CASE WHEN a.election_date IS NULL THEN b.party_cd ELSE a.party_cd END AS party_cd,
       CASE WHEN a.election_date IS NULL THEN b.race_code ELSE a.race_code END AS race_code,
       CASE WHEN a.election_date IS NULL THEN b.ethnic_code ELSE a.ethnic_code END AS ethnic_code,
       CASE WHEN a.election_date IS NULL THEN b.sex_code ELSE a.sex_code END AS sex_code,
       CASE WHEN a.election_date IS NULL THEN b.age_group ELSE a.age_group END AS age_group,
       a.registered_count AS from_registered, a.voted_count AS from_voted, a.turnout_rate AS from_turnout,
       b.registered_count AS to_registered, b.voted_count AS to_voted, b.turnout_rate AS to_turnout,
       b.turnout_rate - a.turnout_rate AS turnout_change
FROM earlier a FULL JOIN later b
  ON a.county_desc IS NOT DISTINCT FROM b.county_desc
 AND a.party_cd IS NOT DISTINCT FROM b.party_cd
 AND a.race_code IS NOT DISTINCT FROM b.race_code
 AND a.ethnic_code IS NOT DISTINCT FROM b.ethnic_code
 AND a.sex_code IS NOT DISTINCT FROM b.sex_code
 AND a.age_group IS NOT DISTINCT FROM b.age_group
