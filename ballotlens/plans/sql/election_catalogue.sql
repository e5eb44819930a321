SELECT DISTINCT
       regexp_extract(election_lbl, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-'
         || lpad(regexp_extract(election_lbl, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-'
         || lpad(regexp_extract(election_lbl, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS election_date,
       election_desc
FROM hist_full
WHERE regexp_full_match(election_lbl, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND election_desc IS NOT NULL AND length(trim(election_desc, ' ')) > 0
