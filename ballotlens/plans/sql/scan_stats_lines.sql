-- continues line_scans
SELECT * FROM scanned_stats
