"""Console output for streaming micro-batches."""

from __future__ import annotations

import json
import re
from itertools import chain

from pyspark.sql import DataFrame

CONSOLE_ROWS = 20


def show_batch(df: DataFrame, batch_name: str, max_rows: int = CONSOLE_ROWS) -> None:
    """Print the batch name and the first ``max_rows`` rows.

    Spark's built-in console sink collects the entire batch; this fetches only the rows it prints.
    """
    print(f"Batch {batch_name}", flush=True)
    df.show(max_rows)


def show_all(df: DataFrame, batch_name: str) -> None:
    """Print the batch name and all rows without truncation, fetching one partition at a time."""
    print(f"Batch {batch_name}")
    for values in chain([df.columns], df.toLocalIterator()):
        print("|", " | ".join(map(_format_value, values)), "|")
    print(flush=True)


def _format_value(value: object) -> str:
    """Return simple strings as is and JSON-encode the rest, to distinguish nulls, empty and padded strings."""
    is_simple_string = (
        isinstance(value, str) and value != "null" and re.fullmatch(r"[\w.-]+", value)
    )
    return (
        value
        if is_simple_string
        else json.dumps(value, ensure_ascii=False, default=str)
    )
