"""Ad-event analytics on PySpark: streaming counters, a day-partitioned archive and reports over both."""

__version__ = "0.1.0"
