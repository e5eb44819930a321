SELECT * FROM voters
