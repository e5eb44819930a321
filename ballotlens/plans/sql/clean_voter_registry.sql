SELECT * FROM reg
