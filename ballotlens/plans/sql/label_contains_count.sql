SELECT '2025' AS match_text,
       CAST(count(*) FILTER (WHERE contains(election_lbl, '2025')) AS BIGINT) AS rows
FROM hist
