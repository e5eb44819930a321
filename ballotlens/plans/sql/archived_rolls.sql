, archived AS (
  SELECT * FROM (
    SELECT snapshot_dt, replace(trim(ncid, ' '), '"', '') AS ncid, upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
           replace(trim(party_cd, ' '), '"', '') AS party_cd, replace(trim(race_code, ' '), '"', '') AS race_code,
           replace(trim(ethnic_code, ' '), '"', '') AS ethnic_code, replace(trim(sex_code, ' '), '"', '') AS sex_code,
           replace(trim(birth_year, ' '), '"', '') AS birth_year
    FROM registry_snapshots)
  WHERE ncid IS NOT NULL AND length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
)
