, long AS (
  SELECT election_date, upper(trim(county_desc, ' ')) AS county_desc, registered_count, voted_count,
         unnest(['party_cd', 'race_code', 'ethnic_code', 'sex_code', 'age_group']) AS dimension,
         unnest([party_cd, race_code, ethnic_code, sex_code, age_group]) AS value
  FROM turnout
  WHERE county_desc IS NOT NULL AND length(trim(county_desc, ' ')) > 0
)
SELECT election_date, county_desc, dimension, value,
       CAST(sum(registered_count) AS BIGINT) AS registered, CAST(sum(voted_count) AS BIGINT) AS voted,
       CASE WHEN sum(registered_count) = 0 THEN NULL
            ELSE greatest(0.0, least(1.0, CAST(sum(voted_count) AS DOUBLE) / sum(registered_count))) END AS turnout
FROM long
GROUP BY election_date, county_desc, dimension, value
