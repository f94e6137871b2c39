"""Range predicates for Parquet data skipping, built from the integer values that a batch needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftright

_MAX_SPANS = 10_000
_MAX_RANGES = 40
_COARSENING_BITS = 3


def build_range_filter(
    spans: DataFrame, min_col: str, max_col: str | None = None
) -> Column:
    """Build a predicate for rows whose range from ``min_col`` to ``max_col`` may overlap any of the ``spans``.

    ``spans`` has one integer column, or two with inclusive bounds. The predicate covers all spans with a limited
    number of ranges. If there are too many spans, they are coarsened and merged across the smallest gaps.
    """
    low_col, high_col, shift = spans.columns[0], spans.columns[-1], 0
    while (
        len(
            span_rows := _coarsen_spans(spans, low_col, high_col, shift).take(
                _MAX_SPANS + 1
            )
        )
        > _MAX_SPANS
    ):
        shift += _COARSENING_BITS
    intervals = sorted(
        (start << shift, (end + 1 << shift) - 1) for start, end in span_rows
    )
    if not intervals:
        return lit(False)

    gaps, max_end = [], intervals[0][1]
    for start, end in intervals:
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        intervals[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        max_end,
    ]
    ranges = (
        f"{max_col or min_col} >= {start}L AND {min_col} <= {end}L"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges))


def _coarsen_spans(
    spans: DataFrame, low_col: str, high_col: str, shift: int
) -> DataFrame:
    return spans.select(
        shiftright(low_col, shift).alias("start"),
        shiftright(high_col, shift).alias("end"),
    ).distinct()
