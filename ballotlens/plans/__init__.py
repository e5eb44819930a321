"""End-to-end plans: the turnout build, the jobs that publish it, and named
queries over a folder of raw tables."""
