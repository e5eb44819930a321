, places AS (
  SELECT e.election_date, s.county_desc, s.precinct_abbrv AS precinct, CAST(sum(s.total_voters) AS BIGINT) AS registered
  FROM stats_clean s JOIN elections e ON s.source_file = e.file_name AND s.election_date_raw = e.election_lbl
  WHERE lower(s.stats_type) = 'voter'
  GROUP BY ALL
), homes AS (
  SELECT replace(trim(ncid, ' '), '"', '') AS ncid, upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc,
         replace(trim(precinct_abbrv, ' '), '"', '') AS precinct
  FROM voter_registry
), votes AS (
  SELECT d.election_date, h.county_desc, h.precinct, count(*) AS voted
  FROM dedup d JOIN homes h ON d.ncid = h.ncid
  GROUP BY ALL
)
, precincts AS (
  SELECT p.election_date, p.county_desc, p.precinct, p.registered, CAST(coalesce(v.voted, 0) AS BIGINT) AS voted,
         CASE WHEN p.registered = 0 THEN NULL ELSE CAST(coalesce(v.voted, 0) AS DOUBLE) / p.registered END AS turnout
  FROM places p LEFT JOIN votes v
    ON p.election_date = v.election_date AND p.county_desc = v.county_desc AND p.precinct = v.precinct
)
