"""End-to-end jobs.  Each takes ``(spark, data_dir, **params)`` and returns a DataFrame."""
