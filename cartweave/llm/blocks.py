"""Compute corpus-wide statistics for every word position without exploding to a row per word.

Exploding a corpus into n-grams, aggregating them and joining the totals back shuffles many times
the corpus size. Instead, documents are stored in compressed blocks. Each block pre-aggregates its
keys and sends them in packed rows to the shards of the key space. Each shard aggregates across all
blocks and responds in request order, so keys and positions are not shuffled back. This also limits
skew: a hot key that makes up a third of the corpus still costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.llm.exchange import (
    REQUEST_SCHEMA,
    Exchange,
    ShardRequest,
    plan_shard_route,
    unpack_values,
)
from cartweave.llm.kernels.words import split_words, iter_text_slices
from cartweave.sources.scratch import materialize, temporary_copies


@dataclass(frozen=True)
class BlockSizes:
    """Sizes that bound per-task memory: text bytes per block and keys per shard.

    A block emits at most ``fan_out`` rows. With more shards than that, requests are routed through
    intermediate shuffle stages.
    """

    block_bytes: int = 4 * 1024 * 1024
    shard_keys: int = 500_000
    fan_out: int = 16_384


@dataclass(frozen=True)
class Blocks:
    """Documents stored in numbered blocks, with a shard routing plan sized for one key per word."""

    stored: DataFrame
    route: tuple[int, ...]

    @classmethod
    def of(cls, docs_df: DataFrame, sizes: BlockSizes = BlockSizes()) -> Blocks:
        """Pack rows with a ``text`` column into blocks, materialized to be stable across passes."""
        serialized_df = docs_df.mapInArrow(
            partial(_serialize_blocks, sizes.block_bytes), "words long, payload binary"
        )
        blocks_df = materialize(
            serialized_df.withColumn("block", F.monotonically_increasing_id())
        )
        word_count = blocks_df.agg(F.sum("words")).first()[0] or 0
        route = plan_shard_route(word_count // sizes.shard_keys + 1, sizes.fan_out)
        return cls(blocks_df.select("block", "payload"), route)

    def combine(
        self,
        build_request: Callable[..., ShardRequest],
        prior_results: Sequence[DataFrame] = (),
        how: np.ufunc = np.add,
        key_bytes: int = 8,
    ) -> DataFrame:
        """Aggregate ``build_request(batch, *prior_results)`` by key across all blocks.

        The responses are materialized. A later pass receives its block's responses as a matrix with
        one row per hash. The matrix holds the aggregated columns, followed by a flag that is 1 in
        exactly one of the blocks that sent the key.

        Only the lowest ``key_bytes`` bytes of a key are sent to its shard. The collision
        probability per key is about ``shard_keys / 256**key_bytes``, regardless of corpus size.
        """
        exchange = Exchange(self.route, how, key_bytes)

        def partition_request(
            block_id: int, batch: pa.RecordBatch, responses: list[np.ndarray]
        ) -> pa.Table:
            return exchange.deal(block_id, build_request(batch, *responses))

        with temporary_copies(self.stored.sparkSession) as materialize_result:
            return materialize_result(
                exchange.answer(
                    self._visit(partition_request, REQUEST_SCHEMA, prior_results)
                )
            )

    def map(
        self,
        function: Callable[..., pa.Table],
        schema: object,
        prior_results: Sequence[DataFrame],
    ) -> DataFrame:
        """Apply ``function(batch, *prior_results)`` to each block and return all output rows."""
        return self._visit(
            lambda _, batch, responses: function(batch, *responses),
            schema,
            prior_results,
        )

    def _visit(
        self, function: Callable, schema: object, prior_results: Sequence[DataFrame]
    ) -> DataFrame:
        num_results = len(prior_results)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    yield from function(
                        block_id.as_py(), _deserialize_block(payload), []
                    ).to_batches()

        def process_group(group: pa.Table) -> pa.Table:
            block_table, *response_tables = (
                group.filter(pc.equal(group["part"], i)) for i in range(num_results + 1)
            )
            responses = [
                unpack_values(table.sort_by("shard")) for table in response_tables
            ]
            return function(
                block_table["block"][0].as_py(),
                _deserialize_block(block_table["payload"][0]),
                responses,
            )

        if not prior_results:
            return self.stored.mapInArrow(process_partition, schema)
        indexed_dfs = enumerate([self.stored, *prior_results])
        tagged_dfs = [df.withColumn("part", F.lit(i)) for i, df in indexed_dfs]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        return union_df.groupBy("block").applyInArrow(process_group, schema)


def sum_over_distinct_keys(
    responses_df: DataFrame, **measures: Callable[[np.ndarray], np.ndarray]
) -> dict:
    """Sum each measure of the aggregated columns, counting every key in the corpus once."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"]):
                values = unpack_values(batch[row_slice])
                deduplicated = values[values[:, -1] == 1]
                yield pa.record_batch(
                    {
                        name: [int(measure(deduplicated).sum())]
                        for name, measure in measures.items()
                    }
                )

    partial_sums_df = responses_df.mapInArrow(
        compute_partial_sums, ", ".join(f"{name} long" for name in measures)
    )
    return (
        partial_sums_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measures)
        )
        .first()
        .asDict()
    )


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            word_count = len(split_words(batch["text"][row_slice]).starts)
            yield pa.record_batch(
                {"words": [word_count], "payload": [sink.getvalue().to_pybytes()]}
            )


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
