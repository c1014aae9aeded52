"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
tables, reads what it needs, and returns its report as a DataFrame."""
