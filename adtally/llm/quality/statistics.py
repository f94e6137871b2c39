"""Text statistics used by the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.operators.columns import with_column_once

SYMBOLS = "#*$%&|<>"
# Whitespace within a line: tab, vertical tab, form feed and carriage return.
_WHITESPACE_CHARS = "\t\x0b\x0c\r"
_WINDOW_WORDS = 3


def text_statistics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and these counts over each row's full text. All counts are 0 for a null text.

    - ``n_words``: tokens delimited by ASCII whitespace, and ``word_chars``: code points in those tokens
    - ``n_symbols``: characters in ``SYMBOLS``, and ``n_capitals``: uppercase letters
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    """
    text = col("text")
    df = docs.select(*passthrough_columns, coalesce("text", lit("")).alias("text"))
    # An array referenced inside a lambda must be its own column, or it is recomputed for each element.
    df = with_column_once(
        df, "spaced", _replace_characters(text, _WHITESPACE_CHARS + "\n", " ")
    )
    df = with_column_once(df, "words", array_remove(split("spaced", " "), ""))
    df = with_column_once(
        df, "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    )
    df = with_column_once(df, "windows", _sorted_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(replace("spaced", lit(" "))),
        "n_symbols": octet_length(text)
        - octet_length(_replace_characters(text, SYMBOLS, "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return df.select(
        *passthrough_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _replace_characters(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters`` with ``replacement``.

    Unlike ``translate`` and regular expressions, ``replace`` operates on bytes and avoids decoding the text.
    """
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def _sorted_windows(words: Column) -> Column:
    """Return each word window's 64-bit hash ``key`` and ``start`` index, sorted so that duplicates are adjacent."""

    def hash_window(start: Column) -> Column:
        key = xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))
        return struct(key.alias("key"), start.alias("start"))

    last_start = size(words) - _WINDOW_WORDS
    return sort_array(
        transform(
            when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array()),
            hash_window,
        )
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.key == get(windows, index - 1).key) | (
            window.key == get(windows, index + 1).key
        )

    starts = F.filter(windows, is_duplicate).start
    return size(
        array_distinct(
            flatten(
                transform(
                    starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
                )
            )
        )
    )
