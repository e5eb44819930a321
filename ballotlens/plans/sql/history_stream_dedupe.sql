SELECT election_date, ncid, voted_county_desc FROM dedup
