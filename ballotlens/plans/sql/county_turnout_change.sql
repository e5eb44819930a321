, counties AS (
  SELECT election_date, upper(trim(county_desc, ' ')) AS county_desc,
         CASE WHEN sum(registered_count) = 0 THEN NULL
              ELSE greatest(0.0, least(1.0, CAST(sum(voted_count) AS DOUBLE) / sum(registered_count))) END AS turnout
  FROM turnout
  WHERE county_desc IS NOT NULL AND length(trim(county_desc, ' ')) > 0
  GROUP BY election_date, upper(trim(county_desc, ' '))
)
SELECT election_date, county_desc, turnout,
       lag(election_date) OVER (PARTITION BY county_desc ORDER BY election_date) AS previous_election_date,
       lag(turnout) OVER (PARTITION BY county_desc ORDER BY election_date) AS previous_turnout,
       turnout - lag(turnout) OVER (PARTITION BY county_desc ORDER BY election_date) AS change
FROM counties
