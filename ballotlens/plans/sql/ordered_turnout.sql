SELECT CAST(row_number() OVER (ORDER BY election_date ASC NULLS LAST, county_desc ASC NULLS LAST,
         party_cd ASC NULLS LAST, race_code ASC NULLS LAST, ethnic_code ASC NULLS LAST,
         sex_code ASC NULLS LAST, age_group ASC NULLS LAST) AS BIGINT) AS position, *
FROM turnout
