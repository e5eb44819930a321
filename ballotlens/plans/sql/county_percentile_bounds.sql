-- continues slice
SELECT lo, hi, n FROM bounds
