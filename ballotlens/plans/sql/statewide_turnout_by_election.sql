SELECT election_date, CAST(sum(voted_count) AS BIGINT) AS voted,
       CAST(sum(registered_count) AS BIGINT) AS registered,
       CASE WHEN sum(registered_count) = 0 THEN NULL
            ELSE CAST(sum(voted_count) AS DOUBLE) / sum(registered_count) END AS turnout
FROM turnout GROUP BY election_date
