"""Trip analytics on Spark.

Batch and streaming jobs for a ride service's trip events: parse and validate
messages and CSV exports, set rejects aside as dead letters, compute per-region
windowed trip metrics, serve the stored results, and evaluate operational
metric series and alert rules. Every operator is a DataFrame -> DataFrame
function built from native Spark expressions.
"""

__version__ = "0.1.0"
