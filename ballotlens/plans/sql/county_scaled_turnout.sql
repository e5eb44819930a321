-- continues slice
SELECT county_desc, registered, voted, turnout, lo, hi, scaled FROM scaled
