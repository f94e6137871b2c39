"""Classify page URLs as allowed or blocked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from adtally.llm.urls.model import UrlModel
from adtally.llm.urls.rules import UrlRule, longest_matching_rule


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``block_score``.

    If no rule matches, the page is blocked when its model score exceeds ``threshold``. A URL that is null or lacks
    ``://`` has an empty host and path, and is scored as usual. Duplicate rows and null ids are kept, and other
    columns are ignored. The rules are inlined into the query plan, which scales to a few hundred rules.
    """
    rule = longest_matching_rule(rules, col("host"), col("path"))
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce(rule["verdict"], model_verdict).alias("verdict")
    scored = model.score(pages, "page_id")
    return scored.select(
        "page_id", "host", "path", rule["name"].alias("rule"), verdict, "block_score"
    )
