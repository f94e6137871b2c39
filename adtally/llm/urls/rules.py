"""URL parsing, and allow and block rules that match on host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url_col: str) -> Column:
    """Extract the host after the first ``://``, up to a ``/``, ``?`` or ``#``, lowercasing A-Z; empty if missing."""
    return translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_col: str) -> Column:
    """Extract the path after the host, up to a ``?`` or ``#``; empty if missing."""
    return _extract_url_part(url_col, 2)


def _extract_url_part(url_col: str, group: int) -> Column:
    return coalesce(regexp_extract(url_col, _HOST_AND_PATH, group), lit(""))


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @classmethod
    def named(cls, verdict: Literal["allow", "block"], name: str) -> UrlRule:
        """The rule that is written like ``example.com/en/``, or as a bare host."""
        host, _, path = name.partition("/")
        return cls(verdict, host, "/" + path)

    @property
    def name(self) -> str:
        return self.host + self.path


def longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    matches = [
        when(
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (len(rule.name), rule), reverse=True)
    ]
    return coalesce(*matches, no_match)
