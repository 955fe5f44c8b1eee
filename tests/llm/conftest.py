"""Spark configuration for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use three shuffle partitions to exercise task boundaries while keeping tests fast."""
    configure({"spark.sql.shuffle.partitions": "3"})
