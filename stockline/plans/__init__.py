"""Runnable jobs: each reads a folder of raw tables and runs one operator.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults, and returns a DataFrame.
"""
