, rec AS (
  SELECT e.election_date,
         (SELECT count(*) FROM registered r WHERE r.election_date = e.election_date) AS bucket_count,
         (SELECT sum(registered_count) FROM turnout t WHERE t.election_date = e.election_date) AS registered_total,
         (SELECT sum(voted_count) FROM turnout t WHERE t.election_date = e.election_date) AS voted_total,
         (SELECT count(*) FROM voted v WHERE v.election_date = e.election_date) AS voted_bucket_count,
         (SELECT count(*) FROM voted v WHERE v.election_date = e.election_date)
           - (SELECT count(*) FROM orphans o WHERE o.election_date = e.election_date) AS matched_bucket_count,
         (SELECT count(*) FROM turnout t WHERE t.election_date = e.election_date AND t.registered_count = 0)
           AS zero_denominator_buckets,
         (SELECT sum(voted_count) FROM orphans o WHERE o.election_date = e.election_date) AS orphan_votes
  FROM elections e
)
SELECT election_date, CAST(bucket_count AS BIGINT) AS bucket_count,
       CAST(registered_total AS BIGINT) AS registered_total, CAST(voted_total AS BIGINT) AS voted_total,
       CASE WHEN registered_total IS NULL OR registered_total = 0 THEN NULL
            ELSE CAST(voted_total AS DOUBLE) / registered_total END AS statewide_turnout,
       CAST(voted_bucket_count AS BIGINT) AS voted_bucket_count,
       CAST(matched_bucket_count AS BIGINT) AS matched_bucket_count,
       CAST(zero_denominator_buckets AS BIGINT) AS zero_denominator_buckets,
       CAST(orphan_votes AS BIGINT) AS orphan_votes
FROM rec
