"""Scan documents for secrets and mask them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from adtally.llm.batches import map_values
from adtally.llm.corpus import read_table
from adtally.llm.secrets.structures import (
    from_base64,
    is_signed_jwt,
    detect_private_key_kind,
)

# Secrets detected by regex alone. Each kind maps to a pattern that captures the secret, and its minimum length.
PATTERN_KINDS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

# These matches are reported only if they decode and parse. ASCII-armoured blocks may contain escaped line breaks.
_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]+|-(?!----))*+)-----END \1-----"
)
_ARMOUR_LINE_BREAK = re.compile(r"\\[rn]|[\r\n]")
_ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_.-]{40,}={0,2}")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]*+\.[\w-]{40,}+", re.ASCII)
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")
# Config files base64-encode entire key files again, so decode up to this many nested layers.
_MAX_ENCODING_DEPTH = 3


class SecretSpan(NamedTuple):
    """A secret's kind and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secret_spans(text: str, with_names: bool = False) -> list[SecretSpan]:
    """Return all secret spans sorted by start offset. Ties follow ``PATTERN_KINDS`` order, then validated secrets.

    An assignment's span covers its value. If ``with_names`` is set, it runs from the name to the end of the value.
    """
    pattern_spans = [
        SecretSpan(kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in PATTERN_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_validated_secrets(text, _MAX_ENCODING_DEPTH)],
        key=lambda span: span.start,
    )


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and a ``secrets`` array from running ``find_secret_spans`` on its full text.

    Null and empty texts produce an empty array. Duplicate rows are scanned independently, with or without an ID, and
    other columns are ignored. No shuffle is required.
    """

    def scan_text(text: bytes) -> list[SecretSpan]:
        return find_secret_spans(text.decode(errors="replace"), with_names)

    spans = map_values(
        docs.sparkSession,
        _as_binary("text"),
        scan_text,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", coalesce(spans, array()).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask secrets in ``text``, preserving all rows, columns and nulls. Overlapping secrets share a single mask."""

    def mask_text(raw: bytes) -> str:
        text = raw.decode(errors="replace")
        parts = []
        last_end = 0
        for span in find_secret_spans(text):
            if span.start >= last_end:
                parts += [text[last_end : span.start], mask]
            last_end = max(last_end, span.end)
        return "".join([*parts, text[last_end:]])

    return docs.withColumn(
        "text", map_values(docs.sparkSession, _as_binary("text"), mask_text, "string")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count per pattern kind, a digest of those spans, and all spans as ``kind:start:end``.

    Pattern spans cover the full match, so an assignment's span starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _as_binary(column: str) -> Column:
    return col(column).cast("binary")


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[SecretSpan]:
    position = 0
    for block in _ARMOURED_BLOCK.finditer(text):
        if kind := _detect_armoured_kind(block[1], block[2]):
            yield from _scan_encoded_runs(text, position, block.start(), max_depth)
            yield SecretSpan(kind, *block.span())
            position = block.end()
    yield from _scan_encoded_runs(text, position, len(text), max_depth)


def _detect_armoured_kind(label: str, body: str) -> str | None:
    lines = [line.strip() for line in _ARMOUR_LINE_BREAK.split(body)]
    # Skip headers (lines containing ":") and the checksum (the line starting with "=").
    data = _decode_hex_or_base64(
        "".join(
            line for line in lines if ":" not in line and not line.startswith("=")
        ).replace(" ", "")
    )
    # A legacy encrypted PEM key can only be identified by its headers and its cipher's block size.
    if (
        label.endswith("PRIVATE KEY")
        and "DEK-Info:" in body
        and data
        and len(data) % 8 == 0
    ):
        return "encrypted_private_key"
    return detect_private_key_kind(data)


def _scan_encoded_runs(
    text: str, start: int, end: int, max_depth: int
) -> Iterator[SecretSpan]:
    for run in _ENCODED_RUN.finditer(text, start, end):
        tokens = [
            token
            for token in _JWT.finditer(text, *run.span())
            if is_signed_jwt(token[0])
        ]
        yield from (SecretSpan("signed_token", *token.span()) for token in tokens)
        for encoded in () if tokens else _ENCODED.finditer(text, *run.span()):
            if kind := _detect_encoded_kind(
                _decode_hex_or_base64(encoded[0]), max_depth
            ):
                yield SecretSpan(kind, *encoded.span())


def _detect_encoded_kind(data: bytes, max_depth: int) -> str | None:
    if (
        max_depth
        and data.isascii()
        and (inner := next(_find_validated_secrets(data.decode(), max_depth - 1), None))
    ):
        return inner.kind
    return detect_private_key_kind(data)


def _decode_hex_or_base64(text: str) -> bytes:
    """Decode hex or base64 text, returning empty bytes if it is neither."""
    if hex_match := _HEX.fullmatch(text):
        return bytes.fromhex(hex_match[1])
    try:
        return from_base64(text)
    except ValueError:
        return b""
