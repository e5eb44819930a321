, line_text AS (
  SELECT line_id, file_name, try(decode(line)) AS text, octet_length(line) AS nbytes FROM extract_lines
), hist_lines AS (
  SELECT line_id, string_split(text, chr(9)) AS f FROM line_text
  WHERE regexp_full_match(file_name, 'ncvhis_.*\.txt') AND nbytes > 0 AND text IS NOT NULL
), scanned_history AS (
  SELECT * FROM (
    SELECT line_id,
           replace(trim(nullif(f[4], ''), ' '), '"', '') AS election_lbl,
           replace(trim(nullif(f[11], ''), ' '), '"', '') AS ncid,
           upper(replace(trim(nullif(f[2], ''), ' '), '"', '')) AS county_desc
    FROM hist_lines)
  WHERE election_lbl IS NOT NULL AND length(trim(election_lbl, ' ')) > 0 AND lower(trim(election_lbl, ' ')) <> 'election_lbl'
    AND ncid IS NOT NULL AND length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
), reg_lines AS (
  SELECT line_id, string_split(text, chr(9)) AS f FROM line_text
  WHERE regexp_full_match(file_name, 'ncvoter_.*\.txt') AND nbytes > 0 AND text IS NOT NULL
), scanned_registry AS (
  SELECT * FROM (
    SELECT line_id,
           replace(trim(nullif(f[4], ''), ' '), '"', '') AS ncid,
           upper(replace(trim(nullif(f[2], ''), ' '), '"', '')) AS reg_county_desc,
           replace(trim(nullif(f[29], ''), ' '), '"', '') AS party_cd,
           replace(trim(nullif(f[27], ''), ' '), '"', '') AS race_code,
           replace(trim(nullif(f[28], ''), ' '), '"', '') AS ethnic_code,
           replace(trim(nullif(f[30], ''), ' '), '"', '') AS sex_code,
           replace(trim(nullif(f[31], ''), ' '), '"', '') AS birth_year
    FROM reg_lines)
  WHERE ncid IS NOT NULL AND length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
), stats_lines AS (
  SELECT line_id, file_name, string_split(text, chr(9)) AS f FROM line_text
  WHERE regexp_full_match(file_name, 'voter_stats_[0-9]{8}\.txt') AND nbytes > 0
), scanned_stats AS (
  SELECT * FROM (
    SELECT line_id, file_name,
           upper(replace(trim(nullif(f[1], ''), ' '), '"', '')) AS county_desc,
           replace(trim(nullif(f[2], ''), ' '), '"', '') AS election_date_raw,
           replace(trim(nullif(f[3], ''), ' '), '"', '') AS stats_type,
           replace(trim(nullif(f[4], ''), ' '), '"', '') AS precinct_abbrv,
           replace(trim(nullif(f[5], ''), ' '), '"', '') AS vtd_abbrv,
           replace(trim(nullif(f[6], ''), ' '), '"', '') AS party_cd,
           replace(trim(nullif(f[7], ''), ' '), '"', '') AS race_code,
           replace(trim(nullif(f[8], ''), ' '), '"', '') AS ethnic_code,
           replace(trim(nullif(f[9], ''), ' '), '"', '') AS sex_code,
           replace(trim(nullif(f[10], ''), ' '), '"', '') AS age_group,
           CASE WHEN regexp_full_match(replace(trim(nullif(f[11], ''), ' '), '"', ''), '[+-]?[0-9]+')
                THEN TRY_CAST(replace(trim(nullif(f[11], ''), ' '), '"', '') AS BIGINT) END AS total_voters,
           replace(trim(nullif(f[12], ''), ' '), '"', '') AS update_date_raw
    FROM stats_lines)
  WHERE total_voters IS NOT NULL
)
