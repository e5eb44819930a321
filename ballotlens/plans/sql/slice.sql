, slice_counties AS (
  SELECT upper(trim(county_desc, ' ')) AS county_desc,
         CAST(sum(registered_count) AS BIGINT) AS registered, CAST(sum(voted_count) AS BIGINT) AS voted
  FROM turnout
  WHERE election_date = '2024-11-05' AND county_desc IS NOT NULL AND length(trim(county_desc, ' ')) > 0
  GROUP BY upper(trim(county_desc, ' '))
), slice AS (
  SELECT county_desc, registered, voted,
         CASE WHEN registered = 0 THEN NULL
              ELSE greatest(0.0, least(1.0, CAST(voted AS DOUBLE) / registered)) END AS turnout
  FROM slice_counties
), bounds AS (
  SELECT n,
         CASE WHEN n >= 5 THEN r[CAST(floor(0.05 * (n - 1)) AS BIGINT) + 1] ELSE 0.0 END AS lo,
         CASE WHEN n >= 5 THEN r[CAST(floor(0.95 * (n - 1)) AS BIGINT) + 1] ELSE 1.0 END AS hi
  FROM (SELECT CAST(count(turnout) AS BIGINT) AS n,
               list_sort(list(turnout) FILTER (WHERE turnout IS NOT NULL)) AS r FROM slice)
), scaled AS (
  SELECT s.*, b.lo, b.hi,
         CASE WHEN s.turnout IS NULL THEN NULL WHEN b.n < 5 THEN s.turnout WHEN b.hi = b.lo THEN 0.5
              ELSE (least(greatest(s.turnout, b.lo), b.hi) - b.lo) / (b.hi - b.lo) END AS scaled
  FROM slice s CROSS JOIN bounds b
)
