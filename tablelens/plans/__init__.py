"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns the job's result."""
