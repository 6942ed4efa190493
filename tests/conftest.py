"""Fixtures shared by all tests."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from chartlake.session import build_session
from chartlake.sources.lake import Lake

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs Spark jobs, so use a few deterministic examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a non-UTC time zone, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of roughly ten thousand snapshots."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake with an isolated database."""
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def at_scale(monkeypatch, configure):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr("chartlake.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("chartlake.operators.joins.ROWS_PER_SALT", 3)
    monkeypatch.setattr("chartlake.operators.joins.SALTED_KEYS", 2)
    monkeypatch.setattr("chartlake.operators.cooccurrence.MEMBERS_PER_BLOCK", 2)
    monkeypatch.setattr("chartlake.operators.quantiles.VALUES_PER_GROUP", 4)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
