-- continues archived_rolls
, people AS (
  SELECT snapshot_dt, ncid, county_desc, party_cd FROM archived
  QUALIFY row_number() OVER (PARTITION BY snapshot_dt, ncid ORDER BY county_desc NULLS LAST, party_cd NULLS LAST) = 1
), steps AS (
  SELECT snapshot_dt AS later, lag(snapshot_dt) OVER (ORDER BY snapshot_dt) AS earlier FROM (SELECT DISTINCT snapshot_dt FROM archived)
), was AS (
  SELECT * FROM steps JOIN people ON snapshot_dt = earlier
), becomes AS (
  SELECT * FROM steps JOIN people ON snapshot_dt = later WHERE earlier IS NOT NULL
)
SELECT coalesce(w.earlier, b.earlier) AS previous_snapshot_dt, coalesce(w.later, b.later) AS snapshot_dt,
       CASE WHEN w.ncid IS NULL THEN 'added' WHEN b.ncid IS NULL THEN 'removed' ELSE 'stayed' END AS status,
       w.county_desc AS from_county, w.party_cd AS from_party, b.county_desc AS to_county, b.party_cd AS to_party, count(*) AS people
FROM was w FULL JOIN becomes b ON w.later = b.later AND w.ncid = b.ncid
GROUP BY ALL
