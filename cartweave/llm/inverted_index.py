"""A positional inverted index of a corpus, stored as a table that Spark can filter and join.

The corpus is split into segments on document boundaries, and a term has one row per segment that
contains it. Building the index therefore requires no shuffle, and even the most frequent term's
posting list is stored in bounded-size chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartweave.llm.columns import select_id_and_text, text_or_empty
from cartweave.llm.kernels.arrays import to_list_array
from cartweave.llm.kernels.postings import build_postings, split_terms
from cartweave.llm.kernels.words import iter_text_slices
from cartweave.operators.relational.joins import broadcast_if_small, skew_join
from cartweave.sources.scratch import materialize

SEGMENT_BYTES = 6 * 1024 * 1024

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "documents": pa.int64(),
        "occurrences": pa.int64(),
        "positions": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index backed by the ``rows`` DataFrame, which can be saved as Parquet for reuse.

    Each ``segment`` has one row per ``term``, with its ``documents`` and ``occurrences`` counts and
    its packed ``positions``. An additional header row holds the ``doc_ids`` and ``lengths``.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> InvertedIndex:
        """Build an index of all terms in the ``text`` column.

        Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null text
        has no terms, and a text larger than a segment is indexed in full. Other columns are ignored.
        """
        texts = select_id_and_text(docs).withColumn("text", text_or_empty())
        rows = texts.mapInArrow(
            partial(_build_segments, segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
        )
        return cls(materialize(rows))

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, ``slot``, ``doc_id`` and ``length`` in terms."""
        doc_entries = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias(
            "slot", "document"
        )
        exploded = (
            self._headers()
            .select("segment", doc_entries)
            .select("segment", "slot", "document.*")
        )
        return exploded.toDF("segment", "slot", "doc_id", "length")

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the materialized posting lists for every ``term`` in ``terms``."""
        distinct_terms = broadcast_if_small(
            materialize(terms.select("term").distinct())
        )
        postings = self.rows.drop("doc_ids", "lengths")
        return materialize(skew_join(postings, distinct_terms, "term", "left_semi"))

    def dealt(
        self, postings: DataFrame, bundle_terms: DataFrame, num_bundles: int
    ) -> DataFrame:
        """Replicate to each query ``bundle`` the postings and segment headers it needs to decode.

        ``bundle_terms`` is a materialized DataFrame with one row per ``term`` and ``bundle``.
        """
        bundle_ids = F.explode(F.sequence(F.lit(0), F.lit(num_bundles - 1)))
        headers = self._headers().withColumn("bundle", bundle_ids)
        bundle_postings = skew_join(postings, broadcast_if_small(bundle_terms), "term")
        return bundle_postings.unionByName(headers, allowMissingColumns=True)

    def _headers(self) -> DataFrame:
        return self.rows.where(F.isnull("term")).select("segment", "doc_ids", "lengths")


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice, segment_id in zip(
            iter_text_slices(batch["text"], segment_bytes), segment_ids
        ):
            terms, lengths = split_terms(batch["text"][row_slice])
            offsets = np.array([0, len(lengths)])
            doc_ids = to_list_array(batch["doc_id"][row_slice], offsets)
            yield _build_index_batch(
                segment_id,
                {"doc_ids": doc_ids, "lengths": to_list_array(lengths, offsets)},
            )
            yield _build_index_batch(segment_id, build_postings(terms, lengths))


def _build_index_batch(segment_id: int, columns: dict[str, object]) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(num_rows, segment_id)},
        _INDEX_SCHEMA,
    )
