SELECT election_date, ncid, voted_county_desc FROM enriched WHERE reg_county_desc IS NULL
