"""Whole jobs.  Each takes a SparkSession and the folder holding the stored
tables, reads what it needs, and returns the DataFrame it produces (for jobs
that write, the table they wrote, read back)."""
