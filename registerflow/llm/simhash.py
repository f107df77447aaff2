"""SimHash near-duplicate detection, using an anchor-point covering to generate candidate pairs.

The anchors are the codewords of the length-31 Hamming code, whose covering radius is 1 (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014). Each fingerprint is
indexed in the bucket of its nearest anchor, and probes every anchor within the covering radius plus the
threshold. By the triangle inequality, it probes the bucket of every fingerprint that it matches.

The code is applied to each half of the fingerprint separately. Matching fingerprints differ by at most
half the maximum distance in one of their halves, so that is the threshold. A distance of 3 requires 32
probes among 2^27 anchors, whereas a single code over all 64 bits would require about 10,000.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    from_json,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from registerflow.llm.arrays import iter_list_rows, split_batches_by_size
from registerflow.llm.expressions import (
    content_hash,
    pack_row,
    unpack_row,
    text_or_empty,
)
from registerflow.operators.components import find_connected_components
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import first_per_key
from registerflow.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HALF_BITS = 32
CHECK_BITS = 5
CODE_BITS = (1 << CHECK_BITS) - 1
COVERING_RADIUS = 1
HASHES_PER_STEP = (1 << 16) - 1
PAIRS_PER_STEP = 1 << 20


def compute_simhashes(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_key` and `fingerprint` (the bitwise strict majority of XXH64 shingle hashes) per row.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words forms one shingle. Null text or text with no words has fingerprint 0.
    """
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    tokenized = documents.select(
        "doc_id", content_hash(text_or_empty()).alias("text_key"), words.alias("words")
    )

    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice("words", start, shingle_words))),
    )
    hashes = when(size("words") > 0, hashes).otherwise(array())
    return tokenized.select(
        "doc_id",
        "text_key",
        arrow_udf(_majority_bits, "long")(hashes).alias("fingerprint"),
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `compute_simhashes` rows with `group` (the component's minimum fingerprint) and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is
    the minimum id in the connected component. Null and empty texts match through fingerprint 0. Texts are
    never truncated, and duplicate rows are preserved. Rows with null ids match like any other; a group with
    only null ids has a null `component_id`. Other columns are ignored. Empty input returns an empty result.
    """
    simhashes = materialize(compute_simhashes(documents, shingle_words))
    edges = find_hamming_edges(
        materialize(simhashes.select("fingerprint").distinct()), max_distance
    )
    roots = (
        find_connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .hint("merge")
    )
    grouped = join_details(simhashes, roots, ["fingerprint"], "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_details(grouped.drop("root"), component_ids.hint("merge"), ["group"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).withColumn("unnamed", isnull("doc_id"))
    canonical = first_per_key(groups, ["group"], ["unnamed", "doc_id", "text_key"])
    canonical = materialize(canonical.select(struct("text_key", "doc_id").alias("key")))
    packed_rows = pack_row(
        documents, key=struct(content_hash(text_or_empty()).alias("text_key"), "doc_id")
    )
    return unpack_row(
        packed_rows.groupBy("key")
        .agg(first("row").alias("row"))
        .join(canonical.hint("merge"), "key")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return (`node`, `root`) edges with the connectivity of all distinct fingerprint pairs within `max_distance`.

    Skewed buckets are salted into tiles of about `tile_size` fingerprints, and probes are replicated to
    every tile. Each task reduces its edges to a spanning forest, so a dense cluster produces few rows.
    """
    halves = fingerprints.select(
        "fingerprint", explode(array(lit(0), lit(1))).alias("half")
    )
    anchors = _bucket_keys(
        col("fingerprint"), col("half"), COVERING_RADIUS + max_distance // 2
    )
    indexed = halves.select("fingerprint", anchors[0].alias("anchor"))
    probes = halves.select("fingerprint", explode(anchors).alias("anchor"))

    # Force sort-merge joins: Spark estimates the probes at their pre-explode size, which is dozens of
    # times too small, and would otherwise broadcast them.
    tile_counts = (
        indexed.groupBy("anchor")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .hint("merge")
    )
    tiles = (
        join_details(indexed, tile_counts, ["anchor"])
        .groupBy("anchor", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("residents"))
    )
    salted = join_details(probes, tile_counts, ["anchor"]).withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    )
    candidates = join_details(salted, tiles.hint("merge"), ["anchor", "tile"]).select(
        "fingerprint", "residents"
    )
    return candidates.mapInArrow(
        partial(_compare_candidates, max_distance=max_distance),
        "node BIGINT, root BIGINT",
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(hashes), 64), bool)
    for row, values in enumerate(iter_list_rows(hashes)):
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(values), HASHES_PER_STEP):
            bits = np.unpackbits(values[start : start + HASHES_PER_STEP].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(values)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _bucket_keys(fingerprint: Column, half: Column, radius: int) -> Column:
    """Return the codewords within `radius` of one fingerprint half, nearest first, tagged with the half's index."""
    word = call_function(
        "shiftrightunsigned", fingerprint, half * HALF_BITS
    ).bitwiseAND((1 << CODE_BITS) - 1)
    syndrome = lit(0)
    for check_bit in range(CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        syndrome += bit_count(word.bitwiseAND(parity_mask)) % 2 * (1 << check_bit)

    # XOR with a mask yields a codeword if and only if the mask has the same syndrome as the word.
    masks_by_syndrome = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            masks_by_syndrome[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    matching_masks = from_json(
        lit(json.dumps(masks_by_syndrome)), "ARRAY<ARRAY<BIGINT>>"
    )[syndrome]
    return transform(matching_masks, lambda mask: word.bitwiseXOR(mask) * 2 + half)


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "residents", PAIRS_PER_STEP):
        candidates = batch["residents"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(),
            batch["residents"].value_lengths().to_numpy(),
        )
        is_match = (candidates < probes) & (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            _spanning_forest(probes[is_match], candidates[is_match]),
            names=["node", "root"],
        )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the minimum node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
