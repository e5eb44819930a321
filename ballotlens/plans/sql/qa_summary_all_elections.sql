SELECT * FROM qa
