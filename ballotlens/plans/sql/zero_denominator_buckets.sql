SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group, voted_count FROM turnout WHERE registered_count = 0
