-- continues slice
, total AS (
  SELECT CAST(coalesce(sum(voted), 0) AS BIGINT) AS voted, CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered
  FROM slice
)
SELECT voted, registered, CASE WHEN registered = 0 THEN NULL ELSE CAST(voted AS DOUBLE) / registered END AS turnout
FROM total
