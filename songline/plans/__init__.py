"""Multi-stage jobs and their ``(spark, data_dir)`` entry points."""
