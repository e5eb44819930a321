, tagged AS (
  SELECT s.source_file, s.total_voters IS NOT NULL AS countable,
         coalesce(e.election_lbl IS NOT NULL AND s.election_date_raw = e.election_lbl, false) AS right_date,
         coalesce(lower(s.stats_type) = 'voter', false) AS is_voter
  FROM stats_all s LEFT JOIN elections e ON s.source_file = e.file_name
)
SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE NOT countable) AS BIGINT) AS bad_count_rows,
       CAST(count(*) FILTER (WHERE countable AND NOT right_date) AS BIGINT) AS other_date_rows,
       CAST(count(*) FILTER (WHERE countable AND right_date AND NOT is_voter) AS BIGINT) AS other_type_rows,
       CAST(count(*) FILTER (WHERE countable AND right_date AND is_voter) AS BIGINT) AS kept_rows
FROM tagged GROUP BY source_file
