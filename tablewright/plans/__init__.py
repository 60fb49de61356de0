"""Whole jobs.  Each job takes ``(spark, tables_dir)`` and returns its result DataFrame."""
