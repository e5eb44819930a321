SELECT election_date, ncid, voted_county_desc, reg_county_desc, party_cd, race_code, ethnic_code,
       sex_code, birth_year
FROM enriched
