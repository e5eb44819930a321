SELECT * FROM turnout WHERE election_date = '2024-11-05'
