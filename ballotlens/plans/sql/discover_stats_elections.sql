SELECT file_name, election_lbl, election_date, election_year FROM elections
