"""Pseudonymise PII in documents.

A pseudonym depends only on the value and the key, so it is consistent across documents, tasks and runs without a
lookup table or a shuffle.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    length,
    sort_array,
    when,
)

from adtally.llm.batches import map_values
from adtally.llm.corpus import read_table
from adtally.llm.pii.feistel import FeistelPermutation
from adtally.llm.pii.formats import PII_FORMATS, Permute

KEY_ENV_VAR = "ADTALLY_PSEUDONYM_KEY"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"

_PATTERNS = [(re.compile(pii_format.pattern), pii_format) for pii_format in PII_FORMATS]
# Every format contains a digit or an @ and never spans lines, so only lines with one of those are searched.
_PII_PREFILTER_PATTERN = "[0-9@]"
_PII_CANDIDATE_LINE = re.compile(r"^[^\n0-9@]*+[0-9@].*", re.MULTILINE)

_log = logging.getLogger(__name__)


def pseudonymise_text(
    text: str, key: bytes, reverse: bool = False
) -> tuple[str, list[str]]:
    """Replace every valid ``PII_FORMATS`` match and return the new text and the kind of each replacement.

    Set ``reverse`` to restore the original values.
    """

    def permute(value: int, size: int, tweak: str) -> int:
        return FeistelPermutation(key, size, tweak).rotate(value, -1 if reverse else 1)

    parts, kinds, position = [], [], 0
    for line in _PII_CANDIDATE_LINE.finditer(text):
        for start, end, kind, pseudonym in _find_replacements(line[0], permute):
            parts += [text[position : line.start() + start], pseudonym]
            kinds.append(kind)
            position = line.start() + end
    return "".join([*parts, text[position:]]), kinds


def pseudonymise(
    docs: DataFrame, key: bytes, kinds_column: str | None = None, reverse: bool = False
) -> DataFrame:
    """Apply ``pseudonymise_text`` to ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    Card numbers, IBANs, SSNs, phone numbers, IP addresses, dates and email local parts are replaced with other valid
    values. Numbers that fail validation and null or empty texts are left unchanged. Texts are scanned in full
    regardless of length, and duplicate rows are processed independently. ``kinds_column`` adds or overwrites a
    column that lists the kind of each replacement.
    """
    if not key:
        raise ValueError("the key must not be empty")
    candidate_text = when(
        col("text").rlike(_PII_PREFILTER_PATTERN), col("text").cast("binary")
    )
    rewrite = partial(_pseudonymise_bytes, key=key, reverse=reverse)
    result = map_values(
        docs.sparkSession,
        candidate_text,
        rewrite,
        "struct<text: binary, kinds: array<string>>",
    )
    new_text = result["text"].cast("string")
    columns: dict[str, Column] = {"text": coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = coalesce(
            length(new_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    if kinds_column:
        columns[kinds_column] = coalesce(result["kinds"], array())
    return docs.withColumns(columns)


def get_pseudonym_key() -> bytes:
    """Read the key from ``ADTALLY_PSEUDONYM_KEY``, or log a warning and fall back to an insecure default."""
    if not (key := os.environ.get(KEY_ENV_VAR)):
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_ENV_VAR
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII pseudonymised, plus the count and distinct kinds of the replaced values."""
    docs = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(), "kinds"
    )
    distinct_kinds = array_join(sort_array(array_distinct("kinds")), ",")
    return docs.withColumns(
        {"n_replaced": F.size("kinds").cast("long"), "kinds": distinct_kinds}
    )


def _find_replacements(
    line: str, permute: Permute
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for the leftmost non-overlapping valid matches.

    A valid value may start inside a match that fails validation, for example when a card number follows an order
    number. The search for that format therefore resumes one character after the start of the failed match.
    """
    next_matches = {
        pii_format: match
        for pattern, pii_format in _PATTERNS
        if (match := pattern.search(line))
    }
    last_end = 0
    while next_matches:
        pii_format, match = min(next_matches.items(), key=lambda item: item[1].start())
        for value in _iter_match_candidates(match) if match.start() >= last_end else ():
            if (pseudonym := pii_format.rewrite(value, permute)) is not None:
                last_end = match.start() + len(value)
                yield match.start(), last_end, pii_format.kind, pseudonym
                break
        if next_match := match.re.search(line, max(last_end, match.start() + 1)):
            next_matches[pii_format] = next_match
        else:
            del next_matches[pii_format]


def _iter_match_candidates(match: re.Match[str]) -> Iterator[str]:
    """Yield the full match, then each shorter space-delimited prefix that still matches the pattern.

    A word that follows a space-separated number can be mistaken for its last group.
    """
    value = match[0]
    while value:
        if match.re.fullmatch(value):
            yield value
        value = value.rpartition(" ")[0]


def _pseudonymise_bytes(
    text: bytes, key: bytes, reverse: bool
) -> tuple[bytes, list[str]] | None:
    result, kinds = pseudonymise_text(
        text.decode(errors="surrogateescape"), key, reverse
    )
    return (result.encode(errors="surrogateescape"), kinds) if kinds else None
