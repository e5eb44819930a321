SELECT election_date, ncid, voted_county_desc, reg_county_desc FROM enriched
WHERE voted_county_desc IS NOT NULL AND reg_county_desc IS NOT NULL AND voted_county_desc <> reg_county_desc
