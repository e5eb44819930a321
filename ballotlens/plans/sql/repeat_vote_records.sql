, per_voter AS (
  SELECT e.election_date, h.ncid, count(*) AS n, count(DISTINCT h.county_desc) AS counties
  FROM hist h JOIN elections e ON h.election_lbl = e.election_lbl
  GROUP BY e.election_date, h.ncid
)
SELECT election_date, CAST(sum(n) AS BIGINT) AS history_rows, CAST(count(*) AS BIGINT) AS distinct_voters,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE counties >= 2) AS BIGINT) AS conflicting_voters
FROM per_voter GROUP BY election_date
