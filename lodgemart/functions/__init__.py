"""Column expressions shared by the jobs, using only built-in Spark functions."""
