, totals AS (
  SELECT election_date, count(*) AS voters FROM dedup GROUP BY election_date
), returned AS (
  SELECT a.election_date, b.election_date AS later_election_date, count(*) AS returned
  FROM dedup a JOIN dedup b ON a.ncid = b.ncid AND a.election_date < b.election_date
  GROUP BY ALL
)
SELECT a.election_date, b.election_date AS later_election_date, a.voters, b.voters AS later_voters,
       CAST(coalesce(r.returned, 0) AS BIGINT) AS returned, CAST(coalesce(r.returned, 0) AS DOUBLE) / a.voters AS return_rate
FROM totals a JOIN totals b ON a.election_date < b.election_date
LEFT JOIN returned r ON r.election_date = a.election_date AND r.later_election_date = b.election_date
