"""Exact substring deduplication: remove every repeated passage in a corpus at byte granularity.

A window is a substring of `min_bytes` bytes, and its anchor (minimizer) is the minimum hash of its
shorter substrings. Identical windows have the same anchor, so partitioning the corpus by anchor
co-locates all occurrences of a passage:

1. Split texts into segments: runs of consecutive windows with the same anchor. A segment whose anchor
   occurs nowhere else cannot contain a repeat and is filtered out.
2. Count and deduplicate identical segments, then hash-partition them into groups of bounded size.
3. Within a group, compute each shard's Burrows-Wheeler transform and merge the transforms. The longest
   common prefix (LCP) lengths from the merge identify the intervals of repeated windows.
4. Split skewed anchors (those with too many distinct segments, such as a line shared by many documents)
   by repeating these steps with longer substrings. In the worst case the anchor covers its whole window.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    first,
    get,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from registerflow.llm import burrows_wheeler
from registerflow.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    split_batches_by_size,
)
from registerflow.llm.expressions import (
    content_hash,
    let,
    pack_row,
    unpack_row,
    text_or_empty,
)
from registerflow.operators.joins import join_details, semi_join, anti_join
from registerflow.sources.scratch import materialize

MINIMIZER_BYTES = 32
TILE_WINDOWS = 1 << 18
SHARDS_PER_GROUP = 8
BATCH_BYTES = 4 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, group_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Adds or replaces three columns:

    - `removed_spans`: the maximal removed spans, as `start` and exclusive `end` UTF-8 byte offsets;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, excluding partially removed characters.

    All occurrences are removed, including overlapping ones and those within a single document. Matches
    never cross document boundaries. Null text is treated as empty. Only the text is compared, so ids may
    be null or duplicated, and duplicate rows count as repeats. Texts are never truncated. Empty input
    returns an empty result. `group_bytes` bounds per-task memory and does not affect the result.
    """
    data = text_or_empty("row.text").cast("binary")
    packed_rows = pack_row(documents).withColumn("key", content_hash(data))
    texts = packed_rows.select("key", data.alias("data"), lit(1).alias("copies"))
    spans = _find_repeated_spans(
        texts, min_bytes, min(MINIMIZER_BYTES, ceil(min_bytes / 2)), group_bytes
    )

    # Spans grow with the corpus, so never broadcast them. Each text is shuffled once, inside its packed row.
    joined = join_details(packed_rows, spans.hint("merge"), ["key"], "left").withColumn(
        "data", data
    )
    data, removed_spans = col("data"), coalesce("spans", array().cast(_SPANS_TYPE))
    return unpack_row(
        joined,
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(data, removed_spans).cast("binary"),
        kept_text=_remove_spans(
            data,
            transform(
                removed_spans, lambda span: _align_to_utf8_boundaries(data, span)
            ),
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, group_bytes: int
) -> DataFrame:
    """Return the `spans` covered by repeated windows for each `key`. Expects columns `key`, `data` and `copies`."""
    segments = materialize(_find_shared_segments(texts, window, anchor_bytes))
    sizes = (
        segments.select("key", "anchor", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
    )
    sizes = materialize(sizes)
    is_skewed = (col("size") > group_bytes // 2) & lit(anchor_bytes < window)
    total_bytes, skewed_count = sizes.agg(
        zeroifnull(F.sum("size")), count_if(is_skewed)
    ).first()
    skewed_keys = sizes.filter(is_skewed)

    # Separate skewed from non-skewed segments before the shuffle, so each branch shuffles only the rows it needs.
    non_skewed = (
        anti_join(segments, skewed_keys, ["anchor"], unique=True, screened=True)
        if skewed_count
        else segments
    )
    runs = materialize(
        _deduplicate_segments(non_skewed)
        .withColumn(
            "group", pmod(xxhash64("anchor"), lit(total_bytes // group_bytes + 1))
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _search_group(group, window), "key BINARY, start INT, end INT"
        )
    )
    if skewed_count:
        skewed = semi_join(
            segments, skewed_keys, ["anchor"], unique=True, screened=True
        )
        skewed = materialize(_deduplicate_segments(skewed).drop("anchor"))
        skewed_spans = _find_repeated_spans(
            skewed, window, window - (window - anchor_bytes) // 4, group_bytes
        )
        runs = runs.union(skewed_spans.select("key", inline("spans")))
    text_runs = join_details(segments.select("key", "owner", "offset"), runs, ["key"])
    text_runs = text_runs.selectExpr(
        "owner AS key", "struct(offset + start AS start, offset + end AS end) AS run"
    )
    return materialize(
        text_runs.groupBy("key").agg(
            _merge_overlapping_runs(collect_list("run")).alias("spans")
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("key", "anchor").agg(
        first("data").alias("data"), F.sum("copies").alias("copies")
    )


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their source text's key (`owner`) and `offset`."""
    segment_metadata = texts.filter(length("data") >= window).mapInArrow(
        partial(_segment_batches, window=window, anchor_bytes=anchor_bytes),
        "key BINARY, offset INT, size INT, anchor BIGINT, recurs BOOLEAN",
    )
    segment_metadata = materialize(segment_metadata)
    shared = (
        segment_metadata.groupBy("anchor")
        .agg(expr("count(*) > 1 OR any(recurs)").alias("shared"))
        .filter("shared")
    )
    candidates = (
        semi_join(segment_metadata, shared, ["anchor"], unique=True)
        .groupBy("key")
        .agg(collect_set(struct("offset", "size", "anchor")).alias("wanted"))
    )
    distinct_texts = texts.groupBy("key").agg(
        first("data").alias("data"), F.sum("copies").alias("copies")
    )
    slices = transform(
        "wanted",
        lambda seg: seg.withField("data", substring("data", seg.offset + 1, seg.size)),
    )
    segments = distinct_texts.join(candidates, "key").select(
        col("key").alias("owner"), "copies", inline(slices)
    )
    return segments.withColumn("key", content_hash(col("data")))


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["data"])
        parts = []
        for row, text in enumerate(np.split(data, offsets[1:-1])):
            for pos in range(0, len(text) - window + 1, TILE_WINDOWS):
                starts, *rest = _segment_by_minimizer(
                    text[pos : pos + TILE_WINDOWS + window - 1], window, anchor_bytes
                )
                parts.append((np.full(len(starts), row), starts + pos, *rest))
        row_indices, starts, sizes, anchors, anchor_repeats = map(
            np.concatenate, zip(*parts)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "offset": starts.astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "recurs": anchor_repeats
                | (batch["copies"].to_numpy()[row_indices] > 1),
            }
        )


def _segment_by_minimizer(
    text: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size and anchor, and whether the anchor repeats within it (e.g. periodic text)."""
    hashes = _sliding_window_reduce(
        _BYTE_HASHES.take(text),
        anchor_bytes,
        lambda a, b: (a ^ a >> 29) * _GOLDEN_RATIO + b,
    )
    hashes_per_window = window - anchor_bytes + 1
    anchors = _sliding_window_reduce(hashes, hashes_per_window, np.minimum)
    is_start = run_start_mask(anchors)
    anchor_repeats = (hashes[hashes_per_window - 1 :] == anchors) & ~is_start
    if anchor_repeats.any():
        # Cap segments at the length one anchor occurrence can cover, so a periodic run's inner segments are identical.
        positions = np.arange(len(is_start))
        is_start = (
            positions - np.maximum.accumulate(positions * is_start)
        ) % hashes_per_window == 0
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(anchors)) + window - 1
    return (
        starts,
        sizes,
        anchors[starts],
        np.logical_or.reduceat(anchor_repeats, starts),
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _search_group(group: pa.Table, window: int) -> pa.Table:
    """Find the runs of repeated windows in one group of distinct segments."""
    data, offsets = to_byte_buffer(group["data"].combine_chunks())
    text = burrows_wheeler.to_terminated_symbols(data, offsets)
    bounds = offsets + np.arange(len(offsets))
    shard_bounds = np.unique(
        bounds[np.searchsorted(bounds, np.linspace(0, len(text), SHARDS_PER_GROUP + 1))]
    )
    shard_bwts = [
        burrows_wheeler.compute_bwt(shard)
        for shard in np.split(text, shard_bounds[1:-1])
    ]
    ranks, lcp = burrows_wheeler.merge([symbols for symbols, _ in shard_bwts], window)
    positions = np.concatenate(
        [
            starts + shard_start
            for (_, starts), shard_start in zip(shard_bwts, shard_bounds)
        ]
    )

    # Suffixes that start with the same window form an interval. Weight each by its segment's occurrence count.
    interval_ids = np.cumsum(lcp < window)[ranks]
    has_full_window = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text)) > window
    )
    counts = np.repeat(group["copies"].to_numpy(), np.diff(bounds)) * has_full_window
    is_repeated = np.zeros(len(text), bool)
    is_repeated[positions] = (np.bincount(interval_ids, counts[positions]) > 1)[
        interval_ids
    ]

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(bounds, starts, side="right") - 1
    return pa.table(
        {
            "key": group["key"].take(row_indices),
            "start": (starts - bounds[row_indices]).astype(np.int32),
            "end": (stops - bounds[row_indices] + window - 1).astype(np.int32),
        }
    )


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Runs share no windows, so sorting by start also sorts them by end."""

    def merge_sorted(ordered: Column) -> Column:
        first_runs = F.filter(
            ordered, lambda run, i: (i == 0) | (get(ordered, i - 1).end < run.start)
        )
        last_runs = F.filter(
            ordered,
            lambda run, i: coalesce(get(ordered, i + 1).start > run.end, lit(True)),
        )
        return arrays_zip(first_runs.start, last_runs.end).cast(_SPANS_TYPE)

    return let(sort_array(runs), merge_sorted)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove `spans`, which must be in ascending order, from `data`. The resulting string may not be valid UTF-8."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_to_utf8_boundaries(data: Column, span: Column) -> Column:
    """Expand a span to the nearest UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        is_continuation = [
            substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in candidates
        ]
        return coalesce(
            *(when(~flag, pos) for pos, flag in zip(candidates, is_continuation)),
            position
        )

    return struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )
