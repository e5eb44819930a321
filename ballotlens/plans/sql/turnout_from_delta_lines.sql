-- continues line_scans
, d_dedup AS (
  SELECT ncid, min(county_desc) AS voted_county_desc FROM scanned_history WHERE election_lbl = '11/04/2025'
  GROUP BY ncid
), d_voters AS (
  SELECT r.reg_county_desc AS county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code,
         CASE WHEN b IS NULL OR 2025 - b < 18 THEN 'Age < 18 Or Invalid Birth Dates'
              WHEN 2025 - b <= 25 THEN 'Age 18 - 25' WHEN 2025 - b <= 40 THEN 'Age 26 - 40'
              WHEN 2025 - b <= 65 THEN 'Age 41 - 65' ELSE 'Age Over 66' END AS age_group
  FROM d_dedup d JOIN (
    SELECT *, CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS HUGEINT) END AS b
    FROM reg) r ON d.ncid = r.ncid
  WHERE r.reg_county_desc IS NOT NULL
), d_voted AS (
  SELECT county_desc, party_cd, race_code, ethnic_code, sex_code, age_group, count(*) AS voted_count
  FROM d_voters GROUP BY ALL
), d_registered AS (
  SELECT county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
         CAST(sum(total_voters) AS BIGINT) AS registered_count
  FROM scanned_stats
  WHERE file_name = 'voter_stats_20251104.txt' AND election_date_raw = '11/04/2025' AND lower(stats_type) = 'voter'
  GROUP BY ALL
)
SELECT '2025-11-04' AS election_date, r.county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code, r.age_group,
       r.registered_count, CAST(coalesce(v.voted_count, 0) AS BIGINT) AS voted_count,
       CASE WHEN r.registered_count = 0 THEN NULL
            ELSE CAST(coalesce(v.voted_count, 0) AS DOUBLE) / r.registered_count END AS turnout_rate
FROM d_registered r LEFT JOIN d_voted v
  ON r.county_desc = v.county_desc AND r.party_cd = v.party_cd AND r.race_code = v.race_code
 AND r.ethnic_code = v.ethnic_code AND r.sex_code = v.sex_code AND r.age_group = v.age_group
