-- continues archived_rolls
, dated AS (
  SELECT DISTINCT election_lbl[7:10] || '-' || election_lbl[1:2] || '-' || election_lbl[4:5] AS election_date, ncid
  FROM hist WHERE regexp_full_match(election_lbl, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), rolls AS (
  SELECT election_date, (SELECT max(snapshot_dt) FROM archived WHERE snapshot_dt <= election_date) AS snapshot_dt
  FROM (SELECT DISTINCT election_date FROM dated)
), rolled AS (
  SELECT r.election_date, a.county_desc, a.party_cd, a.race_code, a.ethnic_code, a.sex_code,
         CASE WHEN b IS NULL OR y - b < 18 THEN 'Age < 18 Or Invalid Birth Dates' WHEN y - b <= 25 THEN 'Age 18 - 25'
              WHEN y - b <= 40 THEN 'Age 26 - 40' WHEN y - b <= 65 THEN 'Age 41 - 65' ELSE 'Age Over 66' END AS age_group,
         d.ncid IS NOT NULL AS voted
  FROM (SELECT *, CAST(election_date[1:4] AS HUGEINT) AS y FROM rolls) r
  JOIN (SELECT *, CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS BIGINT) END AS b FROM archived) a
    ON a.snapshot_dt = r.snapshot_dt
  LEFT JOIN dated d ON d.election_date = r.election_date AND d.ncid = a.ncid
)
SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
       count(*) AS registered_count, count(*) FILTER (WHERE voted) AS voted_count,
       CAST(count(*) FILTER (WHERE voted) AS DOUBLE) / count(*) AS turnout_rate
FROM rolled GROUP BY ALL
