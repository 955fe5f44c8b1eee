"""String predicates and helpers for parsing and formatting comma-separated list columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a list entry, excluding surrounding spaces.
_TOKEN_PATTERN = r"[^, ](?:[^,]*[^, ])?"
# Matches a digits-only list entry. Limited to 18 digits so that it always fits in a bigint.
_ID_PATTERN = r"(?<![^,]) *([0-9]{1,18}) *(?![^,])"
# Matches an integer list entry in canonical form (no leading zeros or plus sign).
_CANONICAL_ID_PATTERN = r"(?<![^,]) *(0|-?[1-9][0-9]{0,18}) *(?![^,])"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def is_non_empty(col_name: str) -> Column:
    """Return true if the column is neither null nor empty, otherwise false."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def contains_ignore_case(col_name: str, substring: str) -> Column:
    """Check whether the column contains a literal substring (no wildcards), ignoring case."""
    return F.lower(col_name).contains(substring.lower())


def replace_double_spaces(col_name: str) -> Column:
    """Replace each pair of spaces with one space, in a single pass."""
    return F.replace(col_name, F.lit("  "), F.lit(" "))


def digest(*col_names: str) -> Column:
    """Compute a null-safe 128-bit hash of the given columns."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for col_name in col_names for expr in (F.isnull(col_name), F.col(col_name))
    ]
    return F.struct(
        [F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def tokens(col_name: str) -> Column:
    """Split a comma-separated list into trimmed, non-empty entries, keeping duplicates."""
    return F.regexp_extract_all(col_name, F.lit(_TOKEN_PATTERN), 0)


def parse_ids(col_name: str) -> Column:
    """Parse a comma-separated list into ids, preserving order and dropping invalid entries."""
    return F.regexp_extract_all(col_name, F.lit(_ID_PATTERN), 1).cast("array<bigint>")


def parse_canonical_ids(col_name: str) -> Column:
    """Like :func:`parse_ids` for machine-generated lists: drops non-canonical ids like ``007``."""
    return F.regexp_extract_all(col_name, F.lit(_CANONICAL_ID_PATTERN), 1).try_cast(
        "array<bigint>"
    )


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string in ascending numeric order."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")


def collect_comma_separated(col_name: str, *order_by: str) -> Column:
    """Aggregate: join the non-null values with commas in the given order. Null if there are none."""
    order_by_sql = ", ".join(f"`{column}`" for column in order_by)
    return F.expr(f"listagg(`{col_name}`, ',') WITHIN GROUP (ORDER BY {order_by_sql})")


def words(col_name: str) -> Column:
    """Tokenize text into distinct lowercase alphanumeric words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(col_name), F.lit(_WORD_PATTERN), 0)
    )
