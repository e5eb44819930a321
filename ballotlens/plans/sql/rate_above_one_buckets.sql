SELECT * FROM turnout WHERE turnout_rate > 1.0
