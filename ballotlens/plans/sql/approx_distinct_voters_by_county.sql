SELECT election_date, voted_county_desc, CAST(count(DISTINCT ncid) AS DOUBLE) AS estimated_voters
FROM dedup
WHERE voted_county_desc IS NOT NULL
GROUP BY election_date, voted_county_desc
