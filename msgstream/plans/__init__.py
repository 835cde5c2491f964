"""Batch jobs over the traffic tables. Each public job takes ``(spark, folder)``."""
