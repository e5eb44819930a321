, places AS (
  SELECT e.election_date, s.county_desc, s.precinct_abbrv AS precinct, d.dimension, d.value, CAST(sum(s.total_voters) AS BIGINT) AS registered
  FROM stats_clean s JOIN elections e ON s.source_file = e.file_name AND s.election_date_raw = e.election_lbl,
       LATERAL (VALUES ('party_cd', s.party_cd), ('race_code', s.race_code), ('ethnic_code', s.ethnic_code), ('sex_code', s.sex_code),
                       ('age_group', s.age_group)) d(dimension, value)
  WHERE lower(s.stats_type) = 'voter'
  GROUP BY ALL
), homes AS (
  SELECT replace(trim(ncid, ' '), '"', '') AS ncid, upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
         replace(trim(precinct_abbrv, ' '), '"', '') AS precinct, replace(trim(party_cd, ' '), '"', '') AS party_cd,
         replace(trim(race_code, ' '), '"', '') AS race_code, replace(trim(ethnic_code, ' '), '"', '') AS ethnic_code,
         replace(trim(gender_code, ' '), '"', '') AS sex_code, replace(trim(birth_year, ' '), '"', '') AS birth_year
  FROM voter_registry
), residents AS (
  SELECT d.election_date, h.*,
         CASE WHEN b IS NULL OR d.election_year - b < 18 THEN 'Age < 18 Or Invalid Birth Dates'
              WHEN d.election_year - b <= 25 THEN 'Age 18 - 25' WHEN d.election_year - b <= 40 THEN 'Age 26 - 40'
              WHEN d.election_year - b <= 65 THEN 'Age 41 - 65' ELSE 'Age Over 66' END AS age_group
  FROM dedup d JOIN (
    SELECT *, CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN CAST(TRY_CAST(birth_year AS BIGINT) AS HUGEINT) END AS b
    FROM homes) h ON d.ncid = h.ncid
), votes AS (
  SELECT r.election_date, r.county_desc, r.precinct, d.dimension, d.value, count(*) AS voted
  FROM residents r,
       LATERAL (VALUES ('party_cd', r.party_cd), ('race_code', r.race_code), ('ethnic_code', r.ethnic_code), ('sex_code', r.sex_code),
                       ('age_group', r.age_group)) d(dimension, value)
  GROUP BY ALL
)
SELECT p.election_date, p.county_desc, p.precinct, p.dimension, p.value, p.registered, CAST(coalesce(v.voted, 0) AS BIGINT) AS voted,
       CASE WHEN p.registered = 0 THEN NULL ELSE CAST(coalesce(v.voted, 0) AS DOUBLE) / p.registered END AS turnout
FROM places p LEFT JOIN votes v
  ON p.election_date = v.election_date AND p.county_desc = v.county_desc AND p.precinct = v.precinct
 AND p.dimension = v.dimension AND p.value = v.value
