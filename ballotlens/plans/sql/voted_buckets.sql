SELECT * FROM voted
