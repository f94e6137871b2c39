"""Structured Streaming jobs over the message topic.

Every job has a ``start_*`` function, which takes any topic stream and returns the running query, and a
``(spark, data_dir)`` entry point, which replays the stored topic through it and returns the stored output.
Calling the entry point again with the same ``work_dir`` resumes from the checkpoint in that directory.
"""
