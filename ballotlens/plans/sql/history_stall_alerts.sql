, rows_by_day AS (
  SELECT e.election_date, CAST(h.extract_ts AS DATE) AS day, replace(trim(h.ncid, ' '), '"', '') AS ncid
  FROM vote_history h JOIN elections e ON replace(trim(h.election_lbl, ' '), '"', '') = e.election_lbl
), firsts AS (
  SELECT election_date, ncid, min(day) AS day FROM rows_by_day
  WHERE length(trim(ncid, ' ')) > 0 AND lower(trim(ncid, ' ')) <> 'ncid' GROUP BY ALL
), state AS (
  SELECT d.day, f.election_date, count(*) AS voters, max(f.day) AS last_day
  FROM (SELECT DISTINCT CAST(extract_ts AS DATE) AS day FROM vote_history) d JOIN firsts f ON f.day <= d.day
  GROUP BY ALL
)
SELECT election_date, strftime(last_day, '%Y-%m-%d') AS last_new_voter_date, strftime(day, '%Y-%m-%d') AS alert_date, voters
FROM state WHERE last_day < day AND day - last_day >= 14
QUALIFY row_number() OVER (PARTITION BY election_date ORDER BY day) = 1
