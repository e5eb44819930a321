-- continues slice
SELECT * FROM slice
