, cube AS (
  SELECT election_date,
         CAST(16 * grouping(party_cd) + 8 * grouping(race_code) + 4 * grouping(ethnic_code)
              + 2 * grouping(sex_code) + grouping(age_group) AS INTEGER) AS grouping_id,
         county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
         CAST(sum(registered_count) AS BIGINT) AS registered, CAST(sum(voted_count) AS BIGINT) AS voted,
         CASE WHEN sum(registered_count) = 0 THEN NULL
              ELSE greatest(0.0, least(1.0, CAST(sum(voted_count) AS DOUBLE) / sum(registered_count))) END AS turnout
  FROM (SELECT election_date, upper(trim(county_desc, ' ')) AS county_desc, party_cd, race_code, ethnic_code,
               sex_code, age_group, registered_count, voted_count
        FROM turnout WHERE county_desc IS NOT NULL AND length(trim(county_desc, ' ')) > 0)
  GROUP BY election_date, county_desc, CUBE (party_cd, race_code, ethnic_code, sex_code, age_group)
)
SELECT election_date, grouping_id, party_cd, race_code, ethnic_code, sex_code, age_group,
       CAST(sum(voted) AS BIGINT) AS voted, CAST(sum(registered) AS BIGINT) AS registered,
       CASE WHEN sum(registered) = 0 THEN NULL ELSE CAST(sum(voted) AS DOUBLE) / sum(registered) END AS turnout
FROM cube GROUP BY election_date, grouping_id, party_cd, race_code, ethnic_code, sex_code, age_group
