-- Shared definitions of the turnout build, stated directly from the table
-- semantics in DuckDB SQL over the raw tables registered under their names.
-- clean(x) = replace(trim(x, ' '), '"', '').
elections AS (
  SELECT file_name,
         substr(file_name, 17, 2) || '/' || substr(file_name, 19, 2) || '/' || substr(file_name, 13, 4) AS election_lbl,
         substr(file_name, 13, 4) || '-' || substr(file_name, 17, 2) || '-' || substr(file_name, 19, 2) AS election_date,
         CAST(substr(file_name, 13, 4) AS INTEGER) AS election_year
  FROM stats_files
  WHERE regexp_full_match(file_name, 'voter_stats_[0-9]{8}\.txt')
),
hist_raw AS (
  SELECT replace(trim(election_lbl, ' '), '"', '') AS election_lbl,
         replace(trim(ncid, ' '), '"', '') AS ncid,
         upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
         replace(trim(election_desc, ' '), '"', '') AS election_desc
  FROM vote_history
),
hist_full AS (
  SELECT * FROM hist_raw
  WHERE election_lbl IS NOT NULL AND length(trim(election_lbl, ' ')) > 0 AND lower(trim(election_lbl, ' ')) <> 'election_lbl'
    AND ncid IS NOT NULL AND length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
),
hist AS (
  SELECT election_lbl, ncid, county_desc FROM hist_full
),
dedup AS (
  SELECT e.election_date, e.election_year, h.ncid, min(h.county_desc) AS voted_county_desc
  FROM hist h JOIN elections e ON h.election_lbl = e.election_lbl
  GROUP BY e.election_date, e.election_year, h.ncid
),
reg AS (
  SELECT * FROM (
    SELECT replace(trim(ncid, ' '), '"', '') AS ncid,
           upper(replace(trim(county_desc, ' '), '"', '')) AS reg_county_desc,
           replace(trim(party_cd, ' '), '"', '') AS party_cd,
           replace(trim(race_code, ' '), '"', '') AS race_code,
           replace(trim(ethnic_code, ' '), '"', '') AS ethnic_code,
           replace(trim(gender_code, ' '), '"', '') AS sex_code,
           replace(trim(birth_year, ' '), '"', '') AS birth_year
    FROM voter_registry)
  WHERE ncid IS NOT NULL AND length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
),
enriched AS (
  SELECT d.election_date, d.election_year, d.ncid, d.voted_county_desc,
         r.reg_county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code, r.birth_year
  FROM dedup d LEFT JOIN reg r ON d.ncid = r.ncid
),
voters AS (
  SELECT election_date, ncid, reg_county_desc AS county_desc, party_cd, race_code, ethnic_code, sex_code,
         CASE WHEN b IS NULL OR CAST(election_year AS HUGEINT) - b < 18 THEN 'Age < 18 Or Invalid Birth Dates'
              WHEN CAST(election_year AS HUGEINT) - b <= 25 THEN 'Age 18 - 25'
              WHEN CAST(election_year AS HUGEINT) - b <= 40 THEN 'Age 26 - 40'
              WHEN CAST(election_year AS HUGEINT) - b <= 65 THEN 'Age 41 - 65'
              ELSE 'Age Over 66' END AS age_group
  FROM (SELECT *, CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS BIGINT) END AS b
        FROM enriched WHERE reg_county_desc IS NOT NULL)
),
voted AS (
  SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
         CAST(count(*) AS BIGINT) AS voted_count
  FROM voters
  GROUP BY election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group
),
stats_all AS (
  SELECT source_file,
         upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
         replace(trim(election_date, ' '), '"', '') AS election_date_raw,
         replace(trim(stats_type, ' '), '"', '') AS stats_type,
         replace(trim(precinct_abbrv, ' '), '"', '') AS precinct_abbrv,
         replace(trim(vtd_abbrv, ' '), '"', '') AS vtd_abbrv,
         replace(trim(party_cd, ' '), '"', '') AS party_cd,
         replace(trim(race_code, ' '), '"', '') AS race_code,
         replace(trim(ethnic_code, ' '), '"', '') AS ethnic_code,
         replace(trim(sex_code, ' '), '"', '') AS sex_code,
         replace(trim(age_group, ' '), '"', '') AS age_group,
         CASE WHEN regexp_full_match(replace(trim(total_voters, ' '), '"', ''), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(trim(total_voters, ' '), '"', '') AS BIGINT) END AS total_voters,
         replace(trim(update_date, ' '), '"', '') AS update_date_raw
  FROM voter_stats
),
stats_clean AS (
  SELECT * FROM stats_all WHERE total_voters IS NOT NULL
),
registered AS (
  SELECT e.election_date, s.county_desc, s.party_cd, s.race_code, s.ethnic_code, s.sex_code, s.age_group,
         CAST(sum(s.total_voters) AS BIGINT) AS registered_count
  FROM stats_clean s JOIN elections e ON s.source_file = e.file_name AND s.election_date_raw = e.election_lbl
  WHERE lower(s.stats_type) = 'voter'
  GROUP BY e.election_date, s.county_desc, s.party_cd, s.race_code, s.ethnic_code, s.sex_code, s.age_group
),
turnout AS (
  SELECT r.election_date, r.county_desc, r.party_cd, r.race_code, r.ethnic_code, r.sex_code, r.age_group,
         r.registered_count,
         CAST(coalesce(v.voted_count, 0) AS BIGINT) AS voted_count,
         CASE WHEN r.registered_count = 0 THEN NULL
              ELSE CAST(coalesce(v.voted_count, 0) AS DOUBLE) / r.registered_count END AS turnout_rate
  FROM registered r LEFT JOIN voted v
    ON r.election_date = v.election_date AND r.county_desc = v.county_desc AND r.party_cd = v.party_cd
   AND r.race_code = v.race_code AND r.ethnic_code = v.ethnic_code AND r.sex_code = v.sex_code
   AND r.age_group = v.age_group
),
orphans AS (
  SELECT v.* FROM voted v
  WHERE NOT EXISTS (
    SELECT 1 FROM registered r
    WHERE r.election_date = v.election_date AND r.county_desc = v.county_desc AND r.party_cd = v.party_cd
      AND r.race_code = v.race_code AND r.ethnic_code = v.ethnic_code AND r.sex_code = v.sex_code
      AND r.age_group = v.age_group)
),
qa AS (
  SELECT e.election_date, e.election_lbl,
         CAST(coalesce(c.total, 0) AS BIGINT) AS total_voted_ncids,
         CAST(coalesce(c.dropped, 0) AS BIGINT) AS join_mismatches_dropped,
         CASE WHEN coalesce(c.total, 0) = 0 THEN 0.0
              ELSE CAST(coalesce(c.dropped, 0) AS DOUBLE) / c.total END AS join_mismatch_rate,
         CAST(coalesce(c.kept, 0) AS BIGINT) AS county_mismatches_kept,
         CASE WHEN coalesce(c.total, 0) - coalesce(c.dropped, 0) = 0 THEN 0.0
              ELSE CAST(coalesce(c.kept, 0) AS DOUBLE) / (c.total - c.dropped) END AS county_mismatch_rate
  FROM elections e LEFT JOIN (
    SELECT election_date, count(*) AS total,
           count(*) FILTER (WHERE reg_county_desc IS NULL) AS dropped,
           count(*) FILTER (WHERE voted_county_desc IS NOT NULL AND reg_county_desc IS NOT NULL
                                  AND voted_county_desc <> reg_county_desc) AS kept
    FROM enriched GROUP BY election_date) c ON e.election_date = c.election_date
)
