, tagged AS (
  SELECT h.election_lbl,
         h.election_lbl IS NOT NULL AND length(trim(h.election_lbl, ' ')) > 0 AND lower(h.election_lbl) <> 'election_lbl'
           AND h.ncid IS NOT NULL AND length(trim(h.ncid, ' ')) > 0 AND lower(h.ncid) <> 'ncid' AS kept,
         h.election_lbl IN (SELECT election_lbl FROM elections) AS listed
  FROM hist_raw h
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS dropped_rows,
       CAST(count(*) FILTER (WHERE kept AND NOT coalesce(listed, false)) AS BIGINT) AS unmatched_label_rows,
       CAST(count(*) FILTER (WHERE kept AND coalesce(listed, false)) AS BIGINT) AS election_rows
FROM tagged
