, dates AS (
  SELECT DISTINCT election_date FROM turnout
  WHERE election_date IS NOT NULL AND length(trim(election_date, ' ')) > 0
)
SELECT election_date, CAST(row_number() OVER (ORDER BY election_date DESC) AS INTEGER) AS position,
       row_number() OVER (ORDER BY election_date DESC) = 1 AS is_default
FROM dates
