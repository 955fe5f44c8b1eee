"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.kernels.words import iter_text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str = "text") -> Column:
    """Tokenize text into terms, normalized as in the inverted index. Null yields an empty array."""
    lowercased = F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def struct_without_text() -> Column:
    """Pack all columns except ``text`` into a struct to avoid column name collisions."""
    return F.struct("*").dropFields("text")


def hash_uniform(key_col: str, seed: int = 0) -> Column:
    """Hash a column and a seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 11) * 2.0**-53


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply an Arrow function to a text column in bounded-size slices, treating null as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text_or_empty(text))
