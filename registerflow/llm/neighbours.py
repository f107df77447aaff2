"""Approximate nearest neighbour search by cosine similarity, using binary quantization with a random rotation.

Quantization follows Gao and Long, "RaBitQ" (2024). Each vector is normalized, mean-centred and randomly
rotated, and only its sign bits are kept. Together with three scalars, these bits give an unbiased estimate
of any inner product and an error bound. The bound selects the candidates for exact reranking.

Codes and vectors are stored in separate blocks of bounded size and are never replicated. Queries scan every
code block, then probe only the vector blocks that contain their candidates. The search does not
broadcast or collect any rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from math import ceil, hypot

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from registerflow.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    from_byte_buffer,
    iter_list_rows,
)
from registerflow.operators.ordering import first_per_key
from registerflow.session import task_count
from registerflow.sources.scratch import materialize

WORD_BITS = 64
QUERIES_PER_STEP = 64
ROWS_PER_STEP = 1 << 10
ROUNDING_TOLERANCE = 1e-9
# Maximum number of vector blocks covered by one code block.
CODE_BLOCK_SPAN = 16

# Lookup table from a code byte to its eight signs (-1 or +1).
_BYTE_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
_REQUESTS_SCHEMA = (
    "block INT, vec_id BIGINT, embedding ARRAY<DOUBLE>, wanted ARRAY<BIGINT>"
)
_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Evaluates a batch of queries against a loaded block.
BlockScorer = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Quantizer:
    """Quantization parameters: the centroid, the rotation seed, and the minimum code length in bits."""

    centre: np.ndarray
    seed: int
    least_bits: int

    def rotation(self) -> np.ndarray:
        """Return a random projection that preserves lengths and angles, with one output dimension per code bit."""
        num_bits = WORD_BITS * ceil(max(len(self.centre), self.least_bits) / WORD_BITS)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal(
                (num_bits, len(self.centre))
            )
        )
        return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors and their codes: `vec_id`, `embedding`, `digest`, `code`, `gain`, `spread` and `shift`."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, seed: int = 0, least_bits: int = 512
) -> VectorIndex:
    """Build a quantized index from a DataFrame with `vec_id` and `embedding`, without sampling.

    Codes have one bit per dimension and at least `least_bits` bits. The error scales as 1 / sqrt(code length).

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain null or
    non-finite components. Rows are deduplicated by id, keeping the vector that sorts first. Vectors are
    zero-padded to the maximum length. Other columns are ignored. Empty input produces an empty index.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    num_vectors, dimensions = valid_vectors.agg(
        F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _l2_normalize(
                _to_scaled_matrix(batch["embedding"], dimensions)
            ).sum(axis=0)
            yield pa.record_batch({"axis": np.arange(dimensions), "total": total})

    centroid = np.zeros(dimensions)
    for axis, total in (
        valid_vectors.mapInArrow(sum_unit_vectors, "axis BIGINT, total DOUBLE")
        .groupBy("axis")
        .sum("total")
        .collect()
    ):
        centroid[axis] = total / num_vectors
    quantizer = Quantizer(centroid, seed, least_bits)
    schema = """vec_id BIGINT, embedding ARRAY<DOUBLE>, digest BINARY,
        code BINARY, gain DOUBLE, spread DOUBLE, shift DOUBLE"""
    return VectorIndex(
        materialize(
            valid_vectors.mapInArrow(
                lambda batches: _encode_batches(batches, quantizer), schema
            )
        ),
        quantizer,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    confidence: float = 2.5,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's `count` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Queries have `vec_id` and `embedding`, and follow the input rules of `build_index`. The row with
    the query's own id is excluded, and ties are broken by ascending id. Each vector block holds about
    `block_values` components, which bounds memory per task.

    The true cosine is assumed to be within `confidence` standard errors of its estimate. A first pass over the codes
    takes the `count`-th largest lower bound as a threshold. Only rows whose upper bound reaches it are reranked.
    """
    queries = materialize(_filter_valid_vectors(queries))
    quantizer = index.quantizer
    dimensions = len(quantizer.centre)
    num_vector_blocks = index.rows.count() // max(1, block_values // dimensions) + 1
    num_code_blocks = min(
        num_vector_blocks,
        max(
            task_count(queries.sparkSession), ceil(num_vector_blocks / CODE_BLOCK_SPAN)
        ),
    )
    vector_block_id = pmod(xxhash64("vec_id"), lit(num_vector_blocks)).cast("int")
    vectors = index.rows.select(vector_block_id.alias("block"), "vec_id", "embedding")
    codes = materialize(
        _candidate_codes(index, count).withColumns(
            {"home": vector_block_id, "block": vector_block_id % num_code_blocks}
        )
    )

    def scan_code_blocks(
        query_rows: DataFrame, scan_fn: Callable, schema: str
    ) -> DataFrame:
        replicated_queries = query_rows.withColumn(
            "block", explode(sequence(lit(0), lit(num_code_blocks - 1)))
        )
        return _probe_blocks(
            codes,
            replicated_queries,
            lambda rows: partial(
                scan_fn, _CodeBlock(rows, quantizer, count, confidence)
            ),
            schema,
        )

    top_lower_bounds = _top_k_per_query(
        scan_code_blocks(queries, _CodeBlock.lower_bounds, _SCORES_SCHEMA), count
    )
    thresholds = materialize(
        top_lower_bounds.filter(col("rank") == count).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
    )
    # A query with fewer than `count` candidates has no threshold, so all of its candidates are reranked.
    queries_with_threshold = queries.join(
        thresholds.hint("merge"), "vec_id", "left"
    ).fillna(-np.inf, ["bar"])
    requests = scan_code_blocks(
        queries_with_threshold, _CodeBlock.requests, _REQUESTS_SCHEMA
    )
    return _top_k_per_query(
        _probe_blocks(
            vectors,
            requests,
            lambda rows: _VectorBlock(rows, dimensions, count).best,
            _SCORES_SCHEMA,
        ),
        count,
    )


def _candidate_codes(index: VectorIndex, count: int) -> DataFrame:
    """Return the codes, keeping only the `count + 1` lowest ids among duplicate vectors, since lower ids win ties."""
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    # Spark also applies this limit before the shuffle, so a heavily duplicated vector does not become a hot key.
    return (
        index.rows.withColumn("place", duplicate_rank)
        .filter(col("place") <= count + 1)
        .drop("embedding", "digest", "place")
    )


def _top_k_per_query(scores: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _probe_blocks(
    index_rows: DataFrame,
    query_rows: DataFrame,
    make_scorer: Callable[[pa.Table], BlockScorer],
    schema: str,
) -> DataFrame:
    """Load each `block` of index rows into a scorer, then stream that block's queries through it in batches."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_uniform_batches(batch))
        loaded_block_id = None
        for (block_id, is_query), group in groupby(
            chunks,
            lambda chunk: (chunk["block"][0].as_py(), chunk["visits"][0].as_py()),
        ):
            if not is_query:
                loaded_block_id = block_id
                scorer = make_scorer(pa.Table.from_batches(group).sort_by("vec_id"))
            elif block_id == loaded_block_id:
                for chunk in group:
                    for start in range(0, chunk.num_rows, QUERIES_PER_STEP):
                        yield from scorer(chunk.slice(start, QUERIES_PER_STEP))

    index_rows = index_rows.withColumn("visits", lit(0))
    query_rows = query_rows.withColumn("visits", lit(1))
    combined = index_rows.unionByName(query_rows, allowMissingColumns=True)
    partitioned = combined.repartition(task_count(combined.sparkSession), "block")
    return partitioned.sortWithinPartitions("block", "visits").mapInArrow(
        probe_partition, schema
    )


def _split_uniform_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(
        run_start_mask(batch["block"].to_numpy())
        | run_start_mask(batch["visits"].to_numpy())
    )
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], batch.num_rows])
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return first_per_key(rows.filter(is_valid), ["vec_id"], ["embedding"])


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two to prevent overflow and preserve cosines."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    """Quantize vectors so that gain * <signs, q - c> + shift + <c, q> estimates their cosine with a unit query q.

    Here c is the centroid. The standard error of the estimate is at most spread * |q - c|.
    """
    rotation = quantizer.rotation()
    dimensions, num_bits = rotation.shape
    for batch in batches:
        vectors = _to_scaled_matrix(batch["embedding"], dimensions)
        residuals = _l2_normalize(vectors) - quantizer.centre
        rotated = residuals @ rotation
        squared_norms = np.square(rotated).sum(axis=1)
        gain = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        codes = np.packbits(rotated > 0, axis=1)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "digest": pa.array(
                    [sha256(vector).digest() for vector in vectors], pa.binary()
                ),
                "code": from_byte_buffer(
                    codes.ravel(),
                    np.arange(len(codes) + 1) * codes.shape[1],
                    pa.binary(),
                ),
                "gain": gain,
                "spread": np.sqrt(
                    np.maximum(num_bits * gain**2 - squared_norms, 0) / (num_bits - 1)
                ),
                "shift": residuals @ quantizer.centre,
            }
        )


class _CodeBlock:
    """A block of bit-packed codes. Inner products use per-query byte lookup tables, so codes are never unpacked."""

    def __init__(
        self, rows: pa.Table, quantizer: Quantizer, count: int, confidence: float
    ):
        self.centre = quantizer.centre
        self.rotation = quantizer.rotation()
        self.count, self.confidence = count, confidence
        self.ids, self.homes, self.gain, self.spread, self.shift = (
            rows[name].to_numpy()
            for name in ("vec_id", "home", "gain", "spread", "shift")
        )
        self.codes = to_byte_buffer(rows["code"].combine_chunks())[0].reshape(
            rows.num_rows, -1
        )

    def lower_bounds(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's largest cosine lower bounds as `score`, excluding self-matches."""
        results = []
        top_k = min(self.count + 1, len(self.ids))
        for query_id, (estimates, errors) in zip(
            queries["vec_id"].to_numpy(), self.estimates(queries["embedding"])
        ):
            bounds = estimates - self.confidence * errors
            indices = np.argpartition(bounds, -top_k)[-top_k:]
            indices = indices[self.ids[indices] != query_id]
            results.append(
                (np.full(len(indices), query_id), self.ids[indices], bounds[indices])
            )
        yield _build_score_batch(results)

    def requests(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield one rerank request per query and vector `block` with candidates, listing their ids in `wanted`."""
        query_estimates = self.estimates(queries["embedding"])
        for query_index, (threshold, (estimates, errors)) in enumerate(
            zip(queries["bar"].to_pylist(), query_estimates)
        ):
            indices = np.flatnonzero(
                estimates + self.confidence * errors >= threshold - ROUNDING_TOLERANCE
            )
            indices = indices[np.argsort(self.homes[indices], kind="stable")]
            block_starts = np.flatnonzero(run_start_mask(self.homes[indices]))
            if len(block_starts):
                query_rows = queries.select(["vec_id", "embedding"]).take(
                    np.full(len(block_starts), query_index)
                )
                candidate_ids = pa.ListArray.from_arrays(
                    np.append(block_starts, len(indices)), self.ids[indices]
                )
                yield query_rows.add_column(
                    0, "block", self.homes[indices[block_starts]]
                ).append_column("wanted", candidate_ids)

    def estimates(
        self, queries: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated cosine similarities to all rows in the block, with their standard errors."""
        normalized = _l2_normalize(_to_scaled_matrix(queries, len(self.centre)))[
            :, : len(self.centre)
        ]
        rotated = (normalized - self.centre) @ self.rotation
        # Quantize each query with the smallest step for which any signed sum of its components fits in int16.
        steps = np.maximum(np.abs(rotated).sum(axis=1), ROUNDING_TOLERANCE) / (
            2**15 - 1 - rotated.shape[1] // 2
        )
        quantized = np.rint(rotated / steps[:, None])
        norms, rounding_errors = (
            np.linalg.norm(matrix, axis=1)
            for matrix in (rotated, rotated - quantized * steps[:, None])
        )
        for sums, step, offset, norm, rounding_error in zip(
            self._sums(quantized),
            steps,
            normalized @ self.centre,
            norms,
            rounding_errors,
        ):
            yield sums * step * self.gain + self.shift + offset, norm * self.spread + rounding_error * self.gain

    def _sums(self, quantized: np.ndarray) -> np.ndarray:
        """Compute the inner products of integer-quantized queries with the sign vectors of all codes."""
        lookup_tables = (
            _BYTE_SIGNS @ quantized.T.reshape(-1, 8, len(quantized))
        ).astype(np.int16)
        sums = np.empty((len(quantized), len(self.codes)), np.int16)
        for start in range(0, len(self.codes), ROWS_PER_STEP):
            row_slice = slice(start, start + ROWS_PER_STEP)
            sums[:, row_slice] = sum(
                table.take(byte, axis=0)
                for table, byte in zip(lookup_tables, self.codes[row_slice].T)
            ).T
        return sums


class _VectorBlock:
    """A block of full-precision vectors, sorted by ascending id."""

    def __init__(self, rows: pa.Table, dimensions: int, count: int):
        self.ids = rows["vec_id"].to_numpy()
        self.dimensions = dimensions
        self.count = count
        self.vectors = _to_scaled_matrix(rows["embedding"].combine_chunks(), dimensions)
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def best(self, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top candidates by exact cosine. Pairs are summed separately, so duplicates tie exactly."""
        results = []
        queries = _to_scaled_matrix(requests["embedding"], self.dimensions)
        for query_id, query, candidate_ids in zip(
            requests["vec_id"].to_numpy(), queries, iter_list_rows(requests["wanted"])
        ):
            indices = np.searchsorted(
                self.ids, candidate_ids[candidate_ids != query_id]
            )
            dot_products = (self.vectors[indices] * query[: self.dimensions]).sum(
                axis=1
            )
            scores = dot_products / (hypot(*query[query != 0]) * self.norms[indices])
            top_indices = np.lexsort((indices, -scores))[: self.count]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    self.ids[indices[top_indices]],
                    scores[top_indices],
                )
            )
        yield _build_score_batch(results)


def _build_score_batch(results: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )
