"""Packing documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each partition is tokenized and packed in one streaming pass with a fixed number of open windows.
Only windows still open at the end are shuffled, to be merged with those of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pulsemill.llm.documents import text_or_empty
from pulsemill.llm.texts import limit_arrow_batch_size, text_chunks
from pulsemill.llm.tokens import ID_BYTES, Vocabulary
from pulsemill.scratch import checkpoint_to_parquet

# A sequence id is the partition id followed by a counter of this many bits. The upper half of each
# partition's id range is reserved for merged leftover windows.
_COUNTER_BITS = 32
_PARTITIONS_PER_MERGE = 16
_NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_ROWS = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMBERS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
_ROOM = attrgetter("room")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        length = min(self.room, piece.length)
        n_bytes = length * ID_BYTES
        self.pieces.append(piece._replace(ids=piece.ids[:n_bytes]))
        self.room -= length
        return piece._replace(start=piece.start + length, ids=piece.ids[n_bytes:])


@dataclass
class Packer:
    """A best-fit bin packer with up to ``limit`` open ``windows``, sorted fullest first."""

    capacity: int
    limit: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece to the best-fitting window and yield any windows closed as a result."""
        while piece.length:
            best_fit = bisect_left(self.windows, piece.length, key=_ROOM)
            if best_fit < len(self.windows):
                window = self.windows.pop(best_fit)
            elif len(self.windows) < self.limit or piece.length >= self.capacity:
                window = Window(self.capacity)
            else:
                window = self.windows.pop(0)
                if window.room <= self.max_padding:
                    yield window
                    continue
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=_ROOM)
            else:
                yield window


def merge_windows(
    windows: Iterable[Window], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Repack the emptiest windows into the others until at most one exceeds ``max_padding``."""
    packer = Packer(capacity, 1, max_padding, sorted(windows, key=_ROOM))
    while len(packer.windows) > 1 and packer.windows[-2].room > max_padding:
        for piece in packer.windows.pop().pieces:
            yield from packer.place(piece)
    yield from packer.windows


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per piece.

    Each piece has a ``doc_id``, a ``start`` within the document's ``doc_tokens``, a ``length``, a
    ``sequence_id``, an ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers.

    When a document fits none of the ``open_windows``, the fullest is emitted. A document is split
    only if it exceeds ``capacity``, or to fill a window that would otherwise need more than
    ``max_padding`` padding tokens. One sequence per 16 partitions may exceed that padding limit.
    Texts are never truncated and span as many sequences as needed.

    A null or empty text produces only the end token id. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives empty output. Pieces
    are checkpointed before the merge, so executor loss cannot change their sequence ids.
    """
    if min(capacity, open_windows) < 1:
        raise ValueError("capacity and open_windows must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        packer = Packer(capacity, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        for batch in text_chunks(batches):
            closed_windows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                doc_piece = Piece(doc_id, 0, len(ids) // ID_BYTES, memoryview(ids))
                closed_windows += packer.place(doc_piece)
            yield _windows_to_batch(closed_windows, sequence_ids)
        yield _windows_to_batch(packer.windows, sequence_ids, leftover=True)

    def merge_leftovers(rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        ).to_pylist()
        sequence_ids = count(sorted_rows[0]["sequence_id"] + (1 << _COUNTER_BITS - 1))
        merged = merge_windows(
            _windows_from_rows(sorted_rows, capacity), capacity, max_padding
        )
        return pa.table(_windows_to_batch(merged, sequence_ids))

    schema = from_arrow_schema(_ROWS)
    text = make_valid_utf8(text_or_empty()).alias("text")
    with limit_arrow_batch_size(docs.sparkSession):
        pieces = checkpoint_to_parquet(
            docs.select(col("doc_id").cast("long"), text).mapInArrow(
                pack_partition, schema
            )
        )
    merge_group = floor(
        shiftright("sequence_id", _COUNTER_BITS) / _PARTITIONS_PER_MERGE
    )
    leftovers = pieces.where("leftover").withColumn("neighbours", merge_group)
    merged = leftovers.groupBy("neighbours").applyInArrow(merge_leftovers, schema)
    return pieces.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    offsets = col("pieces.offset")
    return sequences.select("sequence_id", ids.alias("ids"), offsets.alias("offsets"))


def _windows_to_batch(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            doc_id, start, doc_tokens, ids = piece
            rows.append(
                (
                    doc_id,
                    start,
                    piece.length,
                    doc_tokens,
                    sequence_id,
                    offset,
                    bytes(ids),
                    leftover,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ROWS)))


def _windows_from_rows(rows: list[dict], capacity: int) -> Iterator[Window]:
    for _, sequence_rows in groupby(rows, itemgetter("sequence_id")):
        window = Window(capacity)
        for row in sequence_rows:
            window.take(
                Piece(
                    row["doc_id"],
                    row["start"],
                    row["doc_tokens"],
                    memoryview(row["ids"]),
                )
            )
        yield window
