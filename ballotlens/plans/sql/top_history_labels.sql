SELECT CAST(row_number() OVER (ORDER BY election_lbl DESC) AS INTEGER) AS position, election_lbl, rows
FROM (SELECT election_lbl, CAST(count(*) AS BIGINT) AS rows FROM hist GROUP BY election_lbl)
ORDER BY election_lbl DESC LIMIT 15
