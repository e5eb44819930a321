, long AS (
  SELECT election_date, 'party_cd' AS dimension, party_cd AS value, registered_count, voted_count FROM turnout
  UNION ALL SELECT election_date, 'race_code', race_code, registered_count, voted_count FROM turnout
  UNION ALL SELECT election_date, 'ethnic_code', ethnic_code, registered_count, voted_count FROM turnout
  UNION ALL SELECT election_date, 'sex_code', sex_code, registered_count, voted_count FROM turnout
  UNION ALL SELECT election_date, 'age_group', age_group, registered_count, voted_count FROM turnout
)
SELECT election_date, dimension, value, CAST(sum(registered_count) AS BIGINT) AS registered,
       CAST(sum(voted_count) AS BIGINT) AS voted,
       CASE WHEN sum(registered_count) = 0 THEN NULL
            ELSE CAST(sum(voted_count) AS DOUBLE) / sum(registered_count) END AS turnout
FROM long GROUP BY election_date, dimension, value
