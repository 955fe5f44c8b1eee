"""Aggregate packed keys across blocks and return the results to each block in request order.

A block sends one row to each shard of the key space. The numbers of blocks and shards both grow
with the corpus, so at scale each row would hold only a key or two. In that case requests are routed
through relays: each relay pre-aggregates one key range for a subset of the blocks and forwards the
result as if it were a block itself. The results are the same, the number of rows per block stays
bounded, and a hot key present in every block reaches its shard once per relay instead of once per
block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    decode_varints,
    find_run_starts,
    encode_varints,
)
from cartweave.sources.scratch import materialize

REQUEST_SCHEMA = "block long, shard long, width long, keys binary, payload binary"
_RESPONSE_SCHEMA = "block long, shard long, width long, payload binary"


class ShardRequest(NamedTuple):
    """A block's distinct 64-bit ``hashes`` in ascending order, with aligned integer ``columns``.

    The hash determines the shard. Within a shard, entries are identified by ``keys`` if provided,
    and otherwise by the hash.
    """

    hashes: np.ndarray
    columns: Sequence[np.ndarray]
    keys: np.ndarray | None = None


def plan_shard_route(num_shards: int, fan_out: int) -> tuple[int, ...]:
    """Return the hash range count after each hop of the shortest route to at least ``num_shards``.

    Every hop splits each range by the same branching factor, which is at most ``fan_out``.
    """
    if fan_out < 2:
        raise ValueError("a block must be able to send to two shards")
    num_hops = next(n for n in count(1) if fan_out**n >= num_shards)
    branching_factor = next(n for n in count(1) if n**num_hops >= num_shards)
    return tuple(branching_factor**hop for hop in range(1, num_hops + 1))


@dataclass(frozen=True)
class Exchange:
    """A request/response shuffle that aggregates values by key.

    ``route`` is the number of hash ranges after each hop, ``how`` is the aggregation ufunc, and
    ``key_bytes`` is the number of bytes per key sent to the shards.
    """

    route: tuple[int, ...]
    how: np.ufunc
    key_bytes: int

    def deal(self, block_id: int, request: ShardRequest) -> pa.Table:
        """Partition a block's request into one row per hash range of the first hop."""
        # The ranges are ascending, so their concatenated responses align with the sorted hashes.
        shard_ids = ((request.hashes >> 32) * self.route[0] >> 32).view(np.int64)
        boundaries = np.append(find_run_starts(shard_ids), len(shard_ids))
        key_columns = (
            [request.hashes] if request.keys is None else [request.hashes, request.keys]
        )
        keys = np.column_stack(key_columns).astype("<u8", copy=False).view(np.uint8)
        if len(self.route) == 1:
            keys = keys[:, -8:][:, : self.key_bytes]
        return pa.table(
            {
                "block": np.full(len(boundaries) - 1, block_id),
                "shard": shard_ids[boundaries[:-1]],
                "width": np.full(len(boundaries) - 1, len(request.columns)),
                "keys": to_binary_array(keys.ravel(), boundaries * keys.shape[1]),
                "payload": _encode_payloads(request.columns, boundaries),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the aggregated columns and a first-occurrence flag for each request row's keys."""
        downstream = replace(self, route=self.route[1:])

        def aggregate_shard(received: pa.Table) -> pa.Table:
            return _aggregate_requests(received, self.how, self.key_bytes)

        def forward_requests(received: pa.Table) -> pa.Table:
            return downstream.deal(
                received["relay"][0].as_py(), _RelayBuffer(received).request(self.how)
            )

        def scatter_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            return _RelayBuffer(received).hand_back(
                unpack_values(responses.sort_by("shard"))
            )

        if not downstream.route:
            return requests.groupBy("shard").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            )
        # Use as many relays as shards, so a relay holds as many keys as a shard.
        relays_per_range = self.route[-1] // self.route[0]
        relay_id = F.col("shard") * relays_per_range + F.pmod(
            F.xxhash64("block"), F.lit(relays_per_range)
        )
        relay_groups = materialize(requests.withColumn("relay", relay_id)).groupBy(
            "relay"
        )
        responses_df = materialize(
            downstream.answer(
                relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA)
            )
        )
        return relay_groups.cogroup(responses_df.groupBy("block")).applyInArrow(
            scatter_responses, _RESPONSE_SCHEMA
        )


def unpack_values(packed: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode packed rows into a matrix. Empty input has no known width, so it yields one column."""
    width = packed["width"][0].as_py() if len(packed) else 1
    return decode_varints(get_bytes_and_offsets(packed["payload"])[0]).reshape(
        -1, width
    )


class _RelayBuffer:
    """The entries received by a relay, sorted identically on the request and response paths."""

    def __init__(self, received: pa.Table):
        self.received = received.sort_by("block")
        self.values = unpack_values(self.received)
        keys, offsets = get_bytes_and_offsets(self.received["keys"])
        self.names = keys.view("<u8").reshape(len(self.values), -1).T
        self.cuts = offsets // (8 * len(self.names))
        self.order = np.lexsort(self.names[::-1])
        self.runs = find_run_starts(*self.names[:, self.order])

    def request(self, agg_func: np.ufunc) -> ShardRequest:
        """Build a pre-aggregated request with one entry per distinct hash and key."""
        hashes, *keys = self.names[:, self.order[self.runs]]
        return ShardRequest(
            hashes, list(agg_func.reduceat(self.values[self.order], self.runs).T), *keys
        )

    def hand_back(self, responses: np.ndarray) -> pa.Table:
        """Scatter responses to the senders. Only a key's first sender inherits its first-occurrence flag."""
        entries = np.empty((len(self.order), responses.shape[1]), np.int64)
        entries[self.order] = np.repeat(
            responses, np.diff(self.runs, append=len(entries)), axis=0
        )
        entries[np.delete(self.order, self.runs), -1] = 0
        return _build_responses(self.received, list(entries.T), self.cuts)


def _aggregate_requests(
    requests: pa.Table, agg_func: np.ufunc, key_bytes: int
) -> pa.Table:
    requests = requests.sort_by("block")
    truncated_keys, offsets = get_bytes_and_offsets(requests["keys"])
    keys = np.zeros((len(truncated_keys) // key_bytes, 8), np.uint8)
    keys[:, :key_bytes] = truncated_keys.reshape(-1, key_bytes)
    # Dictionary codes are assigned in order of first occurrence.
    codes = pa.array(keys.view("<u8").ravel()).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicate_idx = np.flatnonzero(~is_first)
    columns = []
    for values in unpack_values(requests).T:
        aggregated = values[is_first]
        agg_func.at(aggregated, codes[duplicate_idx], values[duplicate_idx])
        columns.append(aggregated[codes])
    return _build_responses(requests, [*columns, is_first], offsets // key_bytes)


def _build_responses(
    requests: pa.Table, columns: Sequence[np.ndarray], boundaries: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "width": np.full(len(requests), len(columns)),
            "payload": _encode_payloads(columns, boundaries),
        }
    )


def _encode_payloads(columns: Sequence[np.ndarray], boundaries: np.ndarray) -> pa.Array:
    data, offsets = encode_varints(np.column_stack(columns))
    return to_binary_array(data, offsets[boundaries * len(columns)])
