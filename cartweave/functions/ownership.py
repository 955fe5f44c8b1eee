"""Predicates for optionally filtering rows by client or config."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_client(client_id: int | None) -> Column:
    """Match rows with the given ``client_id``, or with any non-null one if it is None."""
    return _matches_owner("client_id", client_id)


def matches_config(config_id: int | None) -> Column:
    """Match rows with the given ``config_id``, or with any non-null one if it is None."""
    return _matches_owner("config_id", config_id)


def _matches_owner(col_name: str, owner_id: int | None) -> Column:
    return (
        F.col(col_name).isNotNull() if owner_id is None else F.col(col_name) == owner_id
    )
