, methods AS (
  SELECT e.election_date, replace(trim(h.ncid, ' '), '"', '') AS ncid, min(replace(trim(h.voting_method, ' '), '"', '')) AS voting_method
  FROM vote_history h JOIN elections e ON replace(trim(h.election_lbl, ' '), '"', '') = e.election_lbl
  GROUP BY ALL
), votes AS (
  SELECT v.election_date, d.dimension, d.value, m.voting_method, count(*) AS voters
  FROM voters v JOIN methods m ON v.election_date = m.election_date AND v.ncid = m.ncid,
       LATERAL (VALUES ('party_cd', v.party_cd), ('race_code', v.race_code), ('ethnic_code', v.ethnic_code), ('sex_code', v.sex_code),
                       ('age_group', v.age_group)) d(dimension, value)
  GROUP BY ALL
)
SELECT *, voters / CAST(sum(voters) OVER (PARTITION BY election_date, dimension, value) AS DOUBLE) AS share FROM votes
