, parts AS (
  SELECT q.election_date, q.total_voted_ncids, q.join_mismatches_dropped,
         CAST(coalesce((SELECT sum(voted_count) FROM turnout t WHERE t.election_date = q.election_date), 0) AS BIGINT)
           AS counted_votes,
         CAST(coalesce((SELECT sum(voted_count) FROM orphans o WHERE o.election_date = q.election_date), 0) AS BIGINT)
           AS orphan_votes
  FROM qa q
)
SELECT *, total_voted_ncids = join_mismatches_dropped + counted_votes + orphan_votes AS balanced FROM parts
