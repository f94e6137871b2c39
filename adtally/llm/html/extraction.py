"""Learn a wrapper from all pages of each host and use it to extract each page's main text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from adtally.folders import materialize
from adtally.llm.batches import (
    Columns,
    iter_rows,
    rows_to_batches,
    map_batches,
    map_partitions,
    map_values,
)
from adtally.llm.corpus import read_table, as_utf8_bytes
from adtally.llm.html.content import main_text
from adtally.llm.html.tokens import read_page
from adtally.llm.html.wrappers import (
    Node,
    generalise,
    hash_label_paths,
    replace_with_gaps,
)
from adtally.llm.urls.rules import extract_host
from adtally.operators.joins import join_null_safe, join_lookup, spread

# Branches per level of the tree aggregation that merges a host's layouts, so no task processes all of a large host.
_MERGE_LEVEL_BRANCHES = (4096, 64, 1)
_NUM_SHARDS = 4096
# Wrappers up to this size are joined onto every page. Larger ones are sent once per shard of the host's pages.
_SMALL_WRAPPER_BYTES = 64 << 10
_PAGES_PER_SHARE = 2000


def learn_wrappers(pages: DataFrame, for_other_pages: bool = True) -> DataFrame:
    """Learn one ``wrapper`` per ``host``: a JSON-serialized ``Node`` that all of the host's pages align to.

    Each slot keeps statistics from all its pages, regardless of wrapper size. If ``for_other_pages`` is False,
    subtrees unique to one page and its duplicates are replaced with gaps. That page supplies the same statistics
    at extraction time, and this stops generated class names from growing the wrapper with every page.

    Only layout trees are shuffled, never pages. Layouts are aligned in hash order, so the wrappers do not depend
    on input order or partitioning.
    """
    schema = "host string, layout long, wrapper string"
    host_pages = pages.select(extract_host("url").alias("host"), as_utf8_bytes("html"))
    layouts = map_batches(
        host_pages,
        _distinct_layouts,
        f"{schema}, paths array<long>, least long, greatest long",
    )
    # A large host's most common layout appears in nearly every batch, so pre-aggregate by shard to avoid skew.
    layouts = layouts.withColumn("share", spark_partition_id() % _NUM_SHARDS)
    if for_other_pages:
        layouts = layouts.withColumn("gaps", lit(None).cast("array<long>"))
    else:
        layouts = _add_gap_paths(materialize(layouts, "layouts"))
    sharded = layouts.repartition("host", "layout", "share").select(
        "host", "layout", "gaps", "wrapper"
    )
    wrappers = map_partitions(
        sharded.sortWithinPartitions("host", "layout"), _merge_duplicate_layouts, schema
    )
    for n_branches in _MERGE_LEVEL_BRANCHES:
        bucketed = wrappers.select(
            "host", (col("layout") % n_branches).alias("branch"), "layout", "wrapper"
        )
        ordered = bucketed.repartition("host", "branch").sortWithinPartitions(
            "host", "branch", "layout"
        )
        wrappers = map_partitions(
            ordered, lambda batches: rows_to_batches(_align_branches(batches)), schema
        )
    return wrappers.drop("layout")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` (one block per line) and its ``n_chars`` for each row.

    ``wrappers`` is a materialized result of ``learn_wrappers``; by default they are learned from ``pages``. A page
    whose host has no wrapper uses page-level statistics. Null or empty HTML, or a page without an article, yields
    an empty string. URLs without a host are grouped as one host. Duplicate rows each get a result, with or without
    an ID, and duplicate pages do not cause their article to be classified as template text. Other columns are ignored.
    """
    if wrappers is None:
        wrappers = materialize(learn_wrappers(pages, for_other_pages=False), "wrappers")
    is_large = octet_length("wrapper") > _SMALL_WRAPPER_BYTES
    lookup = wrappers.select(
        "host",
        when(~is_large, col("wrapper")).alias("wrapper"),
        is_large.alias("is_large"),
    )
    host_pages = pages.select(
        "page_id", "url", as_utf8_bytes("html"), extract_host("url").alias("host")
    )
    joined = join_lookup(host_pages, lookup, ["host"], "page_id", "left")
    text = map_values(
        pages.sparkSession,
        struct("html", "wrapper"),
        lambda row: _extract_text(**row),
        "string",
    )
    texts = joined.filter("is_large IS NOT TRUE").select(
        "page_id", "url", text.alias("text")
    )
    if not (large_wrappers := wrappers.filter(is_large)).isEmpty():
        texts = texts.union(
            _extract_texts_sharded(
                joined.filter("is_large").select(*host_pages.columns), large_wrappers
            )
        )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _distinct_layouts(batch: pa.RecordBatch) -> Columns:
    """Parse a batch of pages into layout trees, merging those with the same host and layout.

    Each row includes the path hashes from ``hash_label_paths`` and the minimum and maximum hash of its pages.
    """
    pages_by_layout: dict[tuple[str, int], list[tuple[Node, int]]] = {}
    for host, html in iter_rows([batch]):
        root = read_page(html.decode(errors="replace")).root
        layout_hash = xxh3_64_intdigest(str(root).encode()) >> 1
        pages_by_layout.setdefault((host, layout_hash), []).append(
            (root, xxh3_64_intdigest(html) >> 1)
        )
    rows = []
    for key, group in pages_by_layout.items():
        roots, hashes = zip(*group)
        merged = reduce(generalise, roots)
        rows.append(
            (
                *key,
                merged.to_json(),
                list(set(hash_label_paths(merged).values())),
                min(hashes),
                max(hashes),
            )
        )
    return list(zip(*rows))


def _add_gap_paths(layouts: DataFrame) -> DataFrame:
    """Add ``gaps`` to materialized layouts: the paths unique to one page and its duplicates within a host."""
    occurrences = layouts.select(
        "host", "layout", "least", "greatest", explode("paths").alias("path")
    )
    is_unique = F.min("least") == F.max("greatest")
    paths = occurrences.groupBy("host", "path").agg(
        F.min("layout").alias("layout"), is_unique.alias("is_alone")
    )
    gaps = (
        paths.filter("is_alone")
        .groupBy("host", "layout")
        .agg(collect_list("path").alias("gaps"))
    )
    return join_lookup(
        layouts, materialize(gaps, "gaps"), ["host", "layout"], "share", "left"
    )


def _merge_duplicate_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    layouts = groupby(iter_rows(batches), key=itemgetter(0, 1, 2))
    return rows_to_batches(
        (*key, replace_with_gaps(_merge_wrapper_rows(rows), gaps or ()).to_json())
        for (*key, gaps), rows in layouts
    )


def _align_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for (host, branch), rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
        layouts = (
            _merge_wrapper_rows(layout_rows)
            for _, layout_rows in groupby(rows, key=itemgetter(2))
        )
        yield host, branch, reduce(generalise, layouts).to_json()


def _merge_wrapper_rows(rows: Iterable[tuple]) -> Node:
    return reduce(generalise, (Node.from_json(wrapper) for *_, wrapper in rows))


def _extract_texts_sharded(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Shard each host's pages and extract their text, with one copy of the wrapper sorted first in each shard."""
    shard_counts = materialize(
        pages.groupBy("host").agg(ceil(count("*") / _PAGES_PER_SHARE).alias("shares")),
        "shares",
    )
    shard_id = pmod(xxhash64("page_id", "url"), "shares")
    all_shard_ids = sequence(lit(0), col("shares") - 1)
    sharded_pages = join_lookup(pages, shard_counts, ["host"], "page_id").withColumn(
        "share", shard_id
    )
    replicated_wrappers = join_null_safe(wrappers, shard_counts, ["host"]).withColumn(
        "share", explode(all_shard_ids)
    )
    rows = spread(
        sharded_pages.unionByName(replicated_wrappers, allowMissingColumns=True),
        "host",
        "share",
    )
    rows = rows.sortWithinPartitions("host", "share", isnull("wrapper")).select(
        "page_id", "url", "html", "wrapper"
    )
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return map_partitions(
        rows, lambda batches: rows_to_batches(_extract_shard_texts(batches)), schema
    )


def _extract_shard_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for page_id, url, html, wrapper_json in iter_rows(batches):
        if wrapper_json:
            wrapper = Node.from_json(wrapper_json)
        else:
            yield page_id, url, main_text(
                read_page(html.decode(errors="replace")), wrapper
            )


def _extract_text(html: bytes, wrapper: str | None) -> str:
    page = read_page(html.decode(errors="replace"))
    return main_text(page, _parse_wrapper(wrapper) if wrapper else page.root)


@lru_cache(maxsize=128)
def _parse_wrapper(wrapper: str) -> Node:
    return Node.from_json(wrapper)
