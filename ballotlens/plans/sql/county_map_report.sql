-- continues slice
, total AS (
  SELECT CAST(coalesce(sum(voted), 0) AS BIGINT) AS voted, CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered
  FROM slice
)
SELECT f.feature_id, f.properties.County AS county_name, s.registered, s.voted, s.turnout, s.scaled,
       b.lo, b.hi, t.registered AS total_registered, t.voted AS total_voted,
       CASE WHEN t.registered = 0 THEN NULL ELSE CAST(t.voted AS DOUBLE) / t.registered END AS total_turnout
FROM county_shapes f
LEFT JOIN scaled s ON upper(f.properties.County) = s.county_desc
CROSS JOIN bounds b CROSS JOIN total t
