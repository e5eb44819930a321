, published AS (
  SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
         CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(registered_count, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)) AS BIGINT) AS registered,
         CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(voted_count, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)) AS BIGINT) AS voted
  FROM published_turnout
  GROUP BY election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group
)
SELECT CASE WHEN p.registered IS NULL THEN t.election_date ELSE p.election_date END AS election_date,
       CASE WHEN p.registered IS NULL THEN t.county_desc ELSE p.county_desc END AS county_desc,
       CASE WHEN p.registered IS NULL THEN t.party_cd ELSE p.party_cd END AS party_cd,
       CASE WHEN p.registered IS NULL THEN t.race_code ELSE p.race_code END AS race_code,
       CASE WHEN p.registered IS NULL THEN t.ethnic_code ELSE p.ethnic_code END AS ethnic_code,
       CASE WHEN p.registered IS NULL THEN t.sex_code ELSE p.sex_code END AS sex_code,
       CASE WHEN p.registered IS NULL THEN t.age_group ELSE p.age_group END AS age_group,
       CASE WHEN p.registered IS NULL THEN 'added' WHEN t.registered_count IS NULL THEN 'removed' ELSE 'changed' END AS status,
       p.registered AS old_registered, p.voted AS old_voted, t.registered_count AS new_registered, t.voted_count AS new_voted
FROM published p FULL JOIN turnout t
  ON p.election_date IS NOT DISTINCT FROM t.election_date
 AND p.county_desc IS NOT DISTINCT FROM t.county_desc
 AND p.party_cd IS NOT DISTINCT FROM t.party_cd
 AND p.race_code IS NOT DISTINCT FROM t.race_code
 AND p.ethnic_code IS NOT DISTINCT FROM t.ethnic_code
 AND p.sex_code IS NOT DISTINCT FROM t.sex_code
 AND p.age_group IS NOT DISTINCT FROM t.age_group
WHERE p.registered IS DISTINCT FROM t.registered_count OR p.voted IS DISTINCT FROM t.voted_count
