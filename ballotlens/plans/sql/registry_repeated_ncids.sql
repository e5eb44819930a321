SELECT ncid, CAST(count(*) AS BIGINT) AS registry_rows,
       CAST(count(DISTINCT reg_county_desc) AS BIGINT) AS distinct_counties
FROM reg GROUP BY ncid HAVING count(*) >= 2
