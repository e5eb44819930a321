SELECT * FROM hist
