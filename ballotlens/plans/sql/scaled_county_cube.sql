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
), slice_bounds AS (
  SELECT election_date, grouping_id, party_cd, race_code, ethnic_code, sex_code, age_group, n,
         CASE WHEN n >= 5 THEN r[CAST(floor(0.05 * (n - 1)) AS BIGINT) + 1] ELSE 0.0 END AS lo,
         CASE WHEN n >= 5 THEN r[CAST(floor(0.95 * (n - 1)) AS BIGINT) + 1] ELSE 1.0 END AS hi
  FROM (SELECT election_date, grouping_id, party_cd, race_code, ethnic_code, sex_code, age_group,
               CAST(count(turnout) AS BIGINT) AS n,
               list_sort(list(turnout) FILTER (WHERE turnout IS NOT NULL)) AS r
        FROM cube GROUP BY election_date, grouping_id, party_cd, race_code, ethnic_code, sex_code, age_group)
)
SELECT c.election_date, c.grouping_id, c.county_desc, c.party_cd, c.race_code, c.ethnic_code, c.sex_code,
       c.age_group, c.turnout, b.lo, b.hi, b.n,
       CASE WHEN c.turnout IS NULL THEN NULL WHEN b.n < 5 THEN c.turnout WHEN b.hi = b.lo THEN 0.5
            ELSE (least(greatest(c.turnout, b.lo), b.hi) - b.lo) / (b.hi - b.lo) END AS scaled
FROM cube c JOIN slice_bounds b
  ON c.election_date = b.election_date AND c.grouping_id = b.grouping_id
 AND c.party_cd IS NOT DISTINCT FROM b.party_cd AND c.race_code IS NOT DISTINCT FROM b.race_code
 AND c.ethnic_code IS NOT DISTINCT FROM b.ethnic_code AND c.sex_code IS NOT DISTINCT FROM b.sex_code
 AND c.age_group IS NOT DISTINCT FROM b.age_group
