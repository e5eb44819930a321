SELECT election_lbl, CAST(count(*) AS BIGINT) AS rows FROM hist GROUP BY election_lbl
