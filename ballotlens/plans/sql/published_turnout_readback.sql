SELECT * FROM turnout
