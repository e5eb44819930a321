SELECT * FROM stats_clean
