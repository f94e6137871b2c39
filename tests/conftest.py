from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import running
from adtally.session import build_session
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace
from tests.awkward import awkward_tables
from tests.support import NOON, append_table_file, make_topic_table

# The suite runs thousands of tiny queries. These settings reduce their code compilation and file creation overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=768m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone with DST, so that time-zone-dependent results fail their tests."""
    session = build_session(
        "adtally tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            **FAST_STARTUP_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in awkward_tables().items():
        midpoint = table.num_rows // 2
        append_table_file(data_dir, name, table[:midpoint])
        append_table_file(data_dir, name, table[midpoint:])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in awkward_tables().items():
        append_table_file(data_dir, name, table[:0])
    return str(data_dir)


@pytest.fixture(
    params=[running.MIN_HOT_ROWS, 6, 0],
    ids=["no hot keys", "large keys hot", "small keys hot too"],
)
def any_hot_keys(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default hot-key threshold and with thresholds low enough to trigger skew handling."""
    monkeypatch.setattr(running, "MIN_HOT_ROWS", request.param)


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture
def feed(
    spark: SparkSession, tmp_path: Path, work: Workspace
) -> Callable[..., StreamingQuery]:
    """Return a helper that appends messages to a topic and runs a job from its checkpoint until it consumes them."""
    offsets = count(step=1000)

    def run(start_query, messages, arrived=NOON, **options):
        append_table_file(
            tmp_path, "ad_log_topic", make_topic_table(messages, next(offsets), arrived)
        )
        query = start_query(
            Dataset(spark, str(tmp_path)).topic_stream(),
            store=work.store,
            settings=work.replay,
            **options,
        )
        query.awaitTermination()
        return query

    return run
