"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and reads its named
tables from ``data_dir``; the building blocks take DataFrames and paths."""
