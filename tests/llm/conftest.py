"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use fewer shuffle partitions to speed up the many small jobs these tests run."""
    configure("spark.sql.shuffle.partitions", "3")
