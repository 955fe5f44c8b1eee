"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.session import overriding

# By default, Spark starts a task for every path that it lists.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def scan(
    spark: SparkSession, paths: Sequence[str], kind: str = "parquet", **options
) -> DataFrame:
    """Read the files currently under ``paths``. Spark lists many directories in parallel."""
    with overriding(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        return spark.read.load(list(paths), kind, **options)


def source_file_columns() -> list[Column]:
    """Return columns for a row's source ``file`` and its ``modified`` time in epoch milliseconds."""
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return [F.col("_metadata.file_path").alias("file"), modified_ms.alias("modified")]


def listing(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Return :func:`source_file_columns` for each data file under ``paths``, without opening it."""
    files_df = scan(spark, paths, "binaryFile", **options).select(source_file_columns())
    # Coalesce because Spark plans tasks by file size, even though the contents are not read.
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For stored tables, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it is valid in any process."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file. Return False if the path already exists."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = resolve(spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}")[1]
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    if not fs.exists(hadoop_path):
        raise OSError(f"cannot create {path}")
    return False


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Atomically rename a fully written file or directory to its final path."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(hadoop_path, resolve(spark, new_path)[1]):
        raise OSError(f"cannot create {new_path}")


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
