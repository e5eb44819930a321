-- continues precinct_places
, mapped AS (
  SELECT upper(replace(trim(county_desc, ' '), '"', '')) AS county_desc, replace(trim(precinct_abbrv, ' '), '"', '') AS precinct, boundary
  FROM precinct_shapes
), numbered AS (
  SELECT county_desc, precinct, boundary, unnest(range(1, len(boundary))) AS i FROM mapped WHERE county_desc IS NOT NULL AND precinct IS NOT NULL
), sides AS (
  SELECT county_desc, precinct, boundary[i].x AS ax, boundary[i].y AS ay, boundary[i + 1].x AS bx, boundary[i + 1].y AS by_ FROM numbered
), sound AS (
  SELECT * FROM sides WHERE isfinite(ax) AND isfinite(ay) AND isfinite(bx) AND isfinite(by_) AND (ax <> bx OR ay <> by_)
), adjacent AS (
  SELECT DISTINCT s.county_desc, s.precinct, o.county_desc AS next_county, o.precinct AS next_precinct
  FROM sound s JOIN (
    SELECT * FROM sound UNION ALL SELECT county_desc, precinct, bx, by_, ax, ay FROM sound) o
    ON s.ax = o.ax AND s.ay = o.ay AND s.bx = o.bx AND s.by_ = o.by_
  WHERE s.county_desc <> o.county_desc OR s.precinct <> o.precinct
), around AS (
  SELECT t.election_date, a.county_desc, a.precinct, count(*) AS neighbours, sum(t.voted) AS voted, sum(t.registered) AS registered
  FROM adjacent a JOIN precincts t ON t.county_desc = a.next_county AND t.precinct = a.next_precinct
  GROUP BY ALL
), beside AS (
  SELECT p.*, coalesce(a.neighbours, 0) AS neighbours, CASE WHEN a.registered <> 0 THEN CAST(a.voted AS DOUBLE) / a.registered END AS neighbour_turnout
  FROM precincts p LEFT JOIN around a ON p.election_date = a.election_date AND p.county_desc = a.county_desc AND p.precinct = a.precinct
  WHERE EXISTS (SELECT 1 FROM mapped m WHERE m.county_desc = p.county_desc AND m.precinct = p.precinct)
)
SELECT *, turnout - neighbour_turnout AS difference FROM beside
