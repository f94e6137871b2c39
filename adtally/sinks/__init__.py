"""Output sinks: the archive, keyed tables in Parquet or a database, and the console."""
