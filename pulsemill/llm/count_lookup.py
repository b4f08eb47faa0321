"""Distributed lookup of 64-bit keys in a count table too large for a single task.

Both sides are range-partitioned into shards by key. Each block deduplicates its keys before
requesting them. Keys are shuffled as sorted arrays, and responses hold only the counts, in key order.

Fan-out is capped at a fixed number of ranges; otherwise the arrays would shrink to single keys as
the corpus grows. When there are more shards than that, a relay merges the requests of many blocks
for one coarse range, repartitions them into finer ranges, and routes the counts back.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, shiftleft, shiftright

from pulsemill.llm.ragged import changes, lengths_to_offsets, run_offsets
from pulsemill.llm.texts import batch_by_size, list_array

# A requester writes to at most 2 ** FAN_BITS ranges, and a relay serves at most as many requesters.
FAN_BITS = 10
QUESTIONS = "block long, shard long, keys array<long>"
_ENTRIES = "shard long, keys array<long>, counts array<long>"
_ANSWERS = "block long, shard long, counts array<long>"
_ROWS_AT_A_TIME = 1 << 20


@dataclass(frozen=True)
class Shards:
    """Range partitioning of unsigned 64-bit keys by their leading ``bits`` bits."""

    bits: int

    def questions(self, block: int, keys: np.ndarray, prefix_bits: int = 0) -> pa.Table:
        """Build a block's lookup requests, with schema ``QUESTIONS``. Runs inside a task."""
        keys = np.sort(keys)
        columns = _split_by_shard(keys[changes(keys)], self._finer(prefix_bits))
        return pa.table({"block": np.full(len(columns["shard"]), block), **columns})

    def answers(
        self,
        requests: DataFrame,
        counts_df: DataFrame,
        key_fn: Callable[[pa.Table], np.ndarray],
    ) -> DataFrame:
        """Return the ``count`` in ``counts_df`` for each key of each request, or 0 if missing."""

        def shard_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in map(
                pa.Table.from_batches, batch_by_size(batches, _ROWS_AT_A_TIME)
            ):
                keys = key_fn(rows)
                counts = rows["count"].to_numpy()
                order = keys.argsort()
                yield pa.record_batch(
                    _split_by_shard(keys[order], self.bits, counts=counts[order])
                )

        return self._relayed(
            requests, counts_df.mapInArrow(shard_entries, _ENTRIES), self._finer(0)
        )

    def _relayed(self, requests: DataFrame, entries: DataFrame, bits: int) -> DataFrame:
        """Recursively resolve requests that are partitioned by their keys' leading ``bits`` bits."""
        block, shard = col("block"), col("shard")
        if bits == self.bits:
            request_groups, entry_groups = (
                self._grouped(df, shard) for df in (requests, entries)
            )
            return request_groups.cogroup(entry_groups).applyInArrow(
                _lookup_shard_counts, _ANSWERS
            )

        def merge_requests(asked: pa.Table) -> pa.Table:
            return self.questions(
                asked["block"][0].as_py() >> FAN_BITS, _extract_keys(asked), bits
            )

        def route_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            return _with_counts(asked, lookup_counts(_extract_keys(asked), responses))

        relays = self._grouped(
            requests, shiftleft(shiftright(block, FAN_BITS), bits) + shard
        )
        responses = self._relayed(
            relays.applyInArrow(merge_requests, QUESTIONS), entries, self._finer(bits)
        )
        relay_id = shiftleft(block, bits) + shiftright(shard, self._finer(bits) - bits)
        return relays.cogroup(self._grouped(responses, relay_id)).applyInArrow(
            route_responses, _ANSWERS
        )

    def _grouped(self, rows: DataFrame, place: Column) -> GroupedData:
        return assign_tasks_round_robin(rows, place, 1 << self.bits).groupBy(
            "task", "place"
        )

    def _finer(self, bits: int) -> int:
        return min(bits + FAN_BITS, self.bits)


def assign_tasks_round_robin(
    rows: DataFrame, place: Column, num_tasks: int
) -> DataFrame:
    """Add the group id ``place`` and its round-robin ``task``, then repartition by task.

    Hash partitioning would be skewed, giving some tasks five groups and others none.
    """
    assigned = rows.withColumns(
        {"place": place, "task": (place % num_tasks).cast("int")}
    )
    return assigned.repartitionById(num_tasks, "task")


def lookup_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the count of each key a block requested, including duplicates. Runs inside a task."""
    encoded = pa.array(keys).dictionary_encode()
    counts = np.empty(len(encoded.dictionary), np.int64)
    counts[encoded.dictionary.to_numpy().argsort()] = _flatten_lists(
        responses.sort_by("shard")["counts"]
    )
    return counts[encoded.indices.to_numpy()]


def _split_by_shard(keys: np.ndarray, bits: int, **value_columns: np.ndarray) -> dict:
    """Group sorted keys and their aligned values into list columns, with one row per shard."""
    shards = (keys >> 1 >> (63 - bits)).view(np.int64)
    offsets = run_offsets(shards)
    columns = {"keys": keys.view(np.int64), **value_columns}
    lists = {name: list_array(offsets, values) for name, values in columns.items()}
    return {"shard": shards[offsets[:-1]], **lists}


def _lookup_shard_counts(asked: pa.Table, held: pa.Table) -> pa.Table:
    keys, requested_keys = _extract_keys(held), _extract_keys(asked)
    order = keys.argsort()
    indices = keys[order].searchsorted(requested_keys)
    # Append a zero-count sentinel for lookups beyond the largest key.
    keys, counts = (
        np.pad(values[order], (0, 1))
        for values in (keys, _flatten_lists(held["counts"]))
    )
    return _with_counts(
        asked, np.where(keys[indices] == requested_keys, counts[indices], 0)
    )


def _with_counts(asked: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        asked["keys"].combine_chunks().value_lengths().to_numpy()
    )
    return asked.select(["block", "shard"]).append_column(
        "counts", list_array(offsets, counts)
    )


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return _flatten_lists(rows["keys"]).view(np.uint64)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
