"""Look up a table's maximum id from Parquet footer statistics to avoid a full scan."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartweave.session import overriding
from cartweave.sources import files
from cartweave.sources.schemas import primary_key
from cartweave.sources.tables import Tables

# Aggregate pushdown requires the V2 Parquet source. AQE is unnecessary with one row per file.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}

_log = logging.getLogger(__name__)


def get_max_primary_key(tables: Tables, table_name: str) -> int:
    """Return the maximum id in a table's files, including deleted rows, or 0 if there is none."""
    key = primary_key(table_name)
    footer_max = _read_max_from_footers(tables.spark, tables.paths(table_name), key)
    # Spark looks up column statistics by position, but input files may order columns differently.
    # This filter resolves by name, and skips every row group if the footer maximum is correct.
    above_max_df = tables[table_name].where(
        F.isnotnull(key) if footer_max is None else F.col(key) > footer_max
    )
    max_row = above_max_df.select(key).orderBy(F.desc(key)).first()
    return max_row[key] if max_row else footer_max or 0


def _read_max_from_footers(
    spark: SparkSession, paths: Sequence[str], key: str
) -> int | None:
    if not paths:
        return None
    with overriding(spark, _AGGREGATE_PUSHDOWN_CONF):
        ids = files.scan(spark, paths, schema=f"{key} long", recursiveFileLookup=True)
        try:
            return ids.agg(F.max(key)).collect()[0][0]
        except (Py4JJavaError, PySparkException):
            _log.warning(
                "A file has no statistics for %s, so the whole column is read", key
            )
            return None
