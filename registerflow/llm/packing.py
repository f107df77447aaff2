"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins), so memory does not
grow with the input and no full shuffle is needed. Only windows still open at the end of a partition
are shuffled, to be repacked with those of neighbouring partitions.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import islice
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
    rpad,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from registerflow.llm.tokens import ID_TYPE, BatchTransform
from registerflow.sources.scratch import materialize

PARTITIONS_PER_MERGE = 16
SEQUENCES_PER_BATCH = 256

# Sequence id layout, from high to low bits: partition id, a flag bit for merged leftovers, and a counter.
_PARTITION_SHIFT = 33
_MERGED_ID_OFFSET = 1 << 32

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        """Return the token slice from `start` (inclusive) to `end` (exclusive), relative to this piece."""
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(
            self.doc_id,
            self.start + start,
            len(ids) // ID_TYPE.itemsize,
            self.doc_tokens,
            ids,
        )


# A window's pieces, and whether it was still open when the input ended.
PackedWindow = tuple[list[Piece], bool]


def pack_sequences(
    documents: DataFrame,
    capacity: int = 4096,
    open_windows: int = 128,
    max_padding: float = 0.02,
    prepare: BatchTransform = iter,
) -> DataFrame:
    """Pack the output of `tokenize` into sequences of at most `capacity` tokens, returning one row per piece.

    Each row has the fields of `Piece`, a `sequence_id`, and an `offset` in that sequence, contiguous from 0.
    Sequence ids are unique but not consecutive. A document is split only if it exceeds `capacity`, or to
    fill a sequence whose padding fraction would otherwise exceed `max_padding`.

    All rows are packed, including duplicates and rows with null ids. Among windows with equal free space,
    the most recently used is chosen. Other columns are ignored. Empty input produces an empty result.

    To tokenize and pack `doc_id` and `text` rows in one worker, pass the result of `make_batch_tokenizer` as `prepare`.
    """
    max_pad_tokens = int(max_padding * capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _split_into_pieces(prepare(batches), capacity),
            capacity,
            open_windows,
            max_pad_tokens,
        )
        return _windows_to_batches(
            windows, TaskContext.get().partitionId() << _PARTITION_SHIFT
        )

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        ordered = leftovers.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        windows = _repack_leftovers(
            [Piece(**row) for row in ordered.select(Piece._fields).to_pylist()],
            capacity,
            max_pad_tokens,
        )
        return pa.Table.from_batches(
            _windows_to_batches(
                windows, key[0].as_py() << _PARTITION_SHIFT | _MERGED_ID_OFFSET
            ),
            _SCHEMA,
        )

    # Packing depends on row order, so materialize the result to keep downstream reads consistent.
    schema = from_arrow_schema(_SCHEMA)
    packed = materialize(
        documents.select("doc_id", "ids" if prepare is iter else "text").mapInArrow(
            pack_partition, schema
        )
    )
    merge_group = floor(
        shiftright("sequence_id", _PARTITION_SHIFT) / PARTITIONS_PER_MERGE
    )
    merged = (
        packed.where("leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Group `pack_sequences` output by `sequence_id`, returning `ids` padded to `capacity` and the piece `lengths`.

    Only placement columns and token ids are read, so pieces from duplicate rows or with a null `doc_id` are
    treated like any others. Long documents span several sequences. Empty input produces an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_pad_tokens: int
) -> Iterator[PackedWindow]:
    """Assign each piece to the fullest open window it fits in, opening a new window if there is none.

    At the `open_windows` limit, opening a window evicts the fullest one. If its free space exceeds `max_pad_tokens`,
    it is first filled with a prefix of the piece. A piece that fills a whole sequence never triggers an eviction.
    """
    free_slots, windows = [], []
    for piece in pieces:
        if len(windows) == open_windows and free_slots[-1] < piece.length < capacity:
            remaining = free_slots.pop(0)
            evicted = windows.pop(0)
            if remaining > max_pad_tokens:
                evicted.append(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length)
            yield evicted, False

        index = bisect_left(free_slots, piece.length)
        remaining, window = (
            (free_slots.pop(index), windows.pop(index))
            if index < len(free_slots)
            else (capacity, [])
        )
        window.append(piece)
        if remaining := remaining - piece.length:
            index = bisect_left(free_slots, remaining)
            free_slots.insert(index, remaining)
            windows.insert(index, window)
        else:
            yield window, False
    yield from ((window, True) for window in windows)


def _repack_leftovers(
    sorted_pieces: list[Piece], capacity: int, max_pad_tokens: int
) -> Iterator[PackedWindow]:
    """Run unbounded best fit on pieces sorted longest first, then repack underfilled windows with one open window."""
    pieces_to_repack = []
    for window, _ in pack_best_fit(
        sorted_pieces, capacity, len(sorted_pieces), max_pad_tokens
    ):
        if capacity - sum(piece.length for piece in window) > max_pad_tokens:
            pieces_to_repack += window
        else:
            yield window, False
    yield from pack_best_fit(pieces_to_repack, capacity, 1, max_pad_tokens)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids = value.as_py() or b""
            num_tokens = len(ids) // ID_TYPE.itemsize
            document = Piece(doc_id, 0, num_tokens, num_tokens, ids)
            yield from (
                document.part(start, start + capacity)
                for start in range(0, num_tokens, capacity)
            )


def _windows_to_batches(
    windows: Iterable[PackedWindow], first_id: int
) -> Iterator[pa.RecordBatch]:
    numbered_windows = enumerate(windows, first_id)
    while chunk := list(islice(numbered_windows, SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, (window, is_leftover) in chunk:
            offset = 0
            for piece in window:
                rows.append((*piece, sequence_id, offset, is_leftover))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)
