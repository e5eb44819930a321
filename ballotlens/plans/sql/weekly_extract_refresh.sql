-- continues line_scans
, m_hist AS (
  SELECT * FROM hist UNION ALL SELECT election_lbl, ncid, county_desc FROM scanned_history
), m_reg AS (
  SELECT * FROM reg WHERE ncid NOT IN (SELECT ncid FROM scanned_registry)
  UNION ALL
  SELECT ncid, reg_county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year FROM scanned_registry s
  WHERE line_id = (SELECT max(line_id) FROM scanned_registry o WHERE o.ncid = s.ncid)
), m_stats AS (
  SELECT source_file, county_desc, election_date_raw, stats_type, party_cd, race_code, ethnic_code, sex_code, age_group, total_voters
  FROM stats_clean WHERE source_file NOT IN (SELECT file_name FROM scanned_stats)
  UNION ALL
  SELECT file_name, county_desc, election_date_raw, stats_type, party_cd, race_code, ethnic_code, sex_code, age_group, total_voters
  FROM scanned_stats
), m_votes AS (
  SELECT DISTINCT e.election_date, e.election_year, h.ncid FROM m_hist h JOIN elections e ON h.election_lbl = e.election_lbl
), m_voters AS (
  SELECT v.election_date, r.reg_county_desc AS county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code,
         CASE WHEN b IS NULL OR v.election_year - b < 18 THEN 'Age < 18 Or Invalid Birth Dates'
              WHEN v.election_year - b <= 25 THEN 'Age 18 - 25' WHEN v.election_year - b <= 40 THEN 'Age 26 - 40'
              WHEN v.election_year - b <= 65 THEN 'Age 41 - 65' ELSE 'Age Over 66' END AS age_group
  FROM m_votes v JOIN (
    SELECT *, CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN CAST(TRY_CAST(birth_year AS BIGINT) AS HUGEINT) END AS b
    FROM m_reg WHERE reg_county_desc IS NOT NULL) r ON v.ncid = r.ncid
), m_voted AS (
  SELECT *, count(*) AS voted_count FROM m_voters GROUP BY ALL
), m_registered AS (
  SELECT e.election_date, s.county_desc, s.party_cd, s.race_code, s.ethnic_code, s.sex_code, s.age_group,
         CAST(sum(s.total_voters) AS BIGINT) AS registered_count
  FROM m_stats s JOIN elections e ON s.source_file = e.file_name AND s.election_date_raw = e.election_lbl
  WHERE lower(s.stats_type) = 'voter'
  GROUP BY ALL
)
SELECT r.election_date, r.county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code, r.age_group,
       r.registered_count, CAST(coalesce(v.voted_count, 0) AS BIGINT) AS voted_count,
       CASE WHEN r.registered_count = 0 THEN NULL
            ELSE CAST(coalesce(v.voted_count, 0) AS DOUBLE) / r.registered_count END AS turnout_rate
FROM m_registered r LEFT JOIN m_voted v
  ON r.election_date = v.election_date AND r.county_desc = v.county_desc AND r.party_cd = v.party_cd
 AND r.race_code = v.race_code AND r.ethnic_code = v.ethnic_code AND r.sex_code = v.sex_code AND r.age_group = v.age_group
