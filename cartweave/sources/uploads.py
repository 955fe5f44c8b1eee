"""Reading and writing the CSV files in which clients upload their order history.

Files are UTF-8 with a header and RFC 4180 quoting. An empty field is null, a quoted empty field is
the empty string, and whitespace is preserved.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PARSE_ERRORS_COLUMN = "unreadable"
# The parse-error key that holds the raw text of a record with the wrong number of fields.
RAW_RECORD_COLUMN = "_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_uploads(df: DataFrame, folder: str) -> None:
    """Export rows to a new folder in the upload format."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_uploads(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read uploaded records and cast them to the schema.

    Values that fail to parse become null, and the ``unreadable`` column maps their column names to
    the raw text. A file whose header does not match the schema fails the read, since its values
    would end up in the wrong columns.
    """
    column_names = [*schema.names, RAW_RECORD_COLUMN]
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    # Spark also reads quoted empty fields as null, unless nullValue is set to a sentinel.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=True)
    raw_df = reader.csv(
        folder,
        string_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
    )

    parsed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    error_cols = {
        name: F.when(value.isNull(), F.col(name)) for name, value in parsed_cols.items()
    }
    error_cols[RAW_RECORD_COLUMN] = F.col(RAW_RECORD_COLUMN)
    error_map = F.map_from_arrays(
        F.lit(list(error_cols)), F.array(*error_cols.values())
    )
    return raw_df.select(
        *(value.alias(name) for name, value in parsed_cols.items()),
        F.map_filter(error_map, lambda _, text: text.isNotNull()).alias(
            PARSE_ERRORS_COLUMN
        ),
    )
