"""Batch jobs and reports.

Each module exposes two interfaces: DataFrame transformations for use in other code, and queries
that take ``(spark, data_dir)`` and read the input tables from that directory.
"""
