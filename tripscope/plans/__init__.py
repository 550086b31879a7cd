"""Ready-to-run jobs. Each takes a SparkSession and the folder holding the
landed tables and returns the job's result DataFrame."""
