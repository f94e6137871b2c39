"""Batch jobs and reports, grouped by domain.

Each module provides DataFrame transforms, plus ``(spark, data_dir)`` entry points that run them on the tables
in a data directory. A ``.sql`` file named after an entry point contains the equivalent query in plain SQL.
"""
