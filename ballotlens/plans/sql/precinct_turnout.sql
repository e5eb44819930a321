-- continues precinct_places
SELECT * FROM precincts
