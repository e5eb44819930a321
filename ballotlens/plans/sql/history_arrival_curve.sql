, arrived AS (
  SELECT e.election_date, strftime(h.extract_ts, '%Y-%m-%d') AS extract_date, replace(trim(h.ncid, ' '), '"', '') AS ncid
  FROM vote_history h JOIN elections e ON replace(trim(h.election_lbl, ' '), '"', '') = e.election_lbl
), counted AS (
  SELECT * FROM arrived WHERE length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid'
), firsts AS (
  SELECT election_date, ncid, min(extract_date) AS extract_date FROM counted GROUP BY election_date, ncid
), days AS (
  SELECT DISTINCT election_date, extract_date FROM counted
)
SELECT d.election_date, d.extract_date,
       count(f.ncid) FILTER (WHERE f.extract_date = d.extract_date) AS new_voters,
       count(f.ncid) FILTER (WHERE f.extract_date <= d.extract_date) AS voters_so_far,
       CAST(count(f.ncid) FILTER (WHERE f.extract_date <= d.extract_date) AS DOUBLE) / count(f.ncid) AS share
FROM days d JOIN firsts f ON f.election_date = d.election_date
GROUP BY d.election_date, d.extract_date
