"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Feature hashing maps every n-gram to one of a fixed number of coordinates, so none is dropped and the model size
is known in advance. Each text is represented as a sparse vector and scored with one dot product.

Training splits the labelled texts into shards. In each round all shards start from the same state and apply
FTRL-proximal updates (McMahan et al., 2013) one example at a time, after which their states are averaged.
Shard assignment and example order come from a hash of the text, so the model does not depend on the partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from registerflow.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    release_memory,
    split_batches_by_size,
)
from registerflow.llm.expressions import text_or_empty
from registerflow.llm.sharing import broadcast_by_value
from registerflow.operators.joins import join_details
from registerflow.sources.scratch import materialize

THRESHOLD = 0.7
BATCH_BYTES = 1 << 19

# The first coordinates are intercepts: a global bias, and one for each power-of-two word count bucket.
BIAS, INTERCEPTS = 0, 40

# Class of each UTF-8 byte. Symbol runs count as words and case is preserved: both help separate junk from prose.
_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= ord(" ")
            else _LETTER if byte > 127 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)
# UTF-8 lead bytes of kana and ideographs. These scripts do not use spaces, so each character starts a word.
_IS_WORD_START_BYTE = np.isin(np.arange(256), range(0xE3, 0xEA))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel hash for a word that repeats the previous one, so that repetition is detected even for unseen words.
_REPEAT_MARKER = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train`."""

    max_labels: int = 100_000
    """Maximum number of labelled ids to train on, sampled by a hash of the id."""
    bits: int = 18
    """Number of feature hash bits. The model has `2 ** bits` weights of 8 bytes each."""
    longest_ngram: int = 2
    shard_bytes: int = 8 << 20
    """Approximate bytes of training text per task."""
    rounds: int = 2
    passes: int = 3
    """Number of epochs over each shard's examples per round."""
    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.1
    l2: float = 0.001


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: the `coordinates` and `values` of row i start at `offsets[i]`."""

    offsets: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's dot product with a dense vector. Rows must be non-empty."""
        return np.add.reduceat(
            weights[self.coordinates] * self.values, self.offsets[:-1]
        )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over each row's coordinates and values."""
        return zip(
            np.split(self.coordinates, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )


@dataclass(frozen=True)
class Model:
    """Logistic regression weights and the maximum n-gram length used for feature hashing."""

    weights: np.ndarray
    longest_ngram: int

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        batches = _vectorize_batches(texts, len(self.weights), self.longest_ngram)
        return _sigmoid(
            np.concatenate(
                [np.empty(0), *(batch.dot(self.weights) for batch in batches)]
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the non-zero weights to a new folder. The shape is written last, so a partial save cannot be loaded."""
        nonzero_indices = np.flatnonzero(self.weights)
        weights = pa.table(
            {"coordinate": nonzero_indices, "weight": self.weights[nonzero_indices]}
        )
        spark.createDataFrame(weights).coalesce(1).write.parquet(f"{folder}/weights")
        shape = [
            lit(len(self.weights)).alias("dimensions"),
            lit(self.longest_ngram).alias("longest_ngram"),
        ]
        spark.range(1, numPartitions=1).select(*shape).write.parquet(f"{folder}/shape")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        """Load a model written by `save`, so that later crawls can be scored consistently."""
        dimensions, longest_ngram = spark.read.parquet(f"{folder}/shape").first()
        weight_table = spark.read.parquet(f"{folder}/weights").toArrow()
        weights = np.zeros(dimensions)
        weights[weight_table["coordinate"].to_numpy()] = weight_table[
            "weight"
        ].to_numpy()
        return cls(weights, longest_ngram)


@dataclass(frozen=True)
class FtrlState:
    """FTRL-proximal optimiser state: the adjusted gradient sum and the sum of squared gradients per coordinate."""

    gradients: np.ndarray
    squares: np.ndarray
    settings: TrainingConfig

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss. L1 leaves most of them at exactly 0."""
        settings = self.settings
        gradients = self.gradients[coordinates]
        denominator = (
            settings.beta + np.sqrt(self.squares[coordinates])
        ) / settings.alpha + settings.l2
        return (gradients.clip(-settings.l1, settings.l1) - gradients) / denominator

    def update(self, coordinates: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the state in place for one example, whose coordinates must be distinct."""
        weights = self.weights(coordinates)
        old_squares = self.squares[coordinates]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        self.squares[coordinates] = new_squares = old_squares + gradient**2
        self.gradients[coordinates] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares))
            / self.settings.alpha
            * weights
        )


def train(
    documents: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> Model:
    """Train on the full text of the documents that `labels` (`doc_id`, `quality`) marks as good (1) or bad (0).

    Label rows with a null are ignored. Identical texts, including duplicate rows, become one example with their
    mean label. Null text is treated as empty, and other columns are ignored. With no examples, all weights are 0.
    """
    examples = materialize(
        _build_training_examples(documents, labels, settings.max_labels)
    )
    shard_count = ceil(
        examples.agg(zeroifnull(F.sum("size"))).first()[0] / settings.shard_bytes
    )
    state = FtrlState(
        np.zeros(1 << settings.bits), np.zeros(1 << settings.bits), settings
    )
    for _ in range(settings.rounds if shard_count else 0):
        state = _run_averaging_round(examples, shard_count, state)
    return Model(state.weights(), settings.longest_ngram)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add or replace `score`, the probability from 0 to 1 that the full, untruncated text is of good quality.

    Only the text is used, so identical texts get identical scores. Null text is treated as empty and scored by the
    intercepts alone. An untrained model predicts 0.5. Other columns are preserved; empty input gives an empty result.
    """
    return documents.withColumn("score", _predict_probability(documents, model))


def filter_by_quality(
    documents: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. Edge cases are handled as in `score`."""
    return documents.filter(_predict_probability(documents, model) >= threshold)


def threshold_report(
    scored: DataFrame, labels: DataFrame, steps: int = 20
) -> DataFrame:
    """Evaluate `filter_by_quality` at each `threshold` of 0, 1 / `steps`, ... 1, given the output of `score`.

    `kept_documents` and `kept_bytes` count all rows, including duplicates, and full texts; null text counts as empty.
    `precision` and `recall` use only labelled rows, and are null when their denominator is 0. Pass held-out labels
    that were not used for training. Labels are averaged per id, and label rows with a null are ignored.
    Rows with a null score are never kept, and other columns are ignored. Empty input keeps 0 at every threshold.
    """
    thresholds = lit([step / steps for step in range(steps + 1)])
    score_bucket = array_max(
        F.filter(thresholds, lambda threshold: threshold <= col("score"))
    )
    rows = scored.select(
        "doc_id",
        score_bucket.alias("threshold"),
        octet_length(text_or_empty()).alias("size"),
    )
    aggregates = {
        "rows": count("*"),
        "size": F.sum("size"),
        "labelled": count("label"),
        "good": F.sum("label"),
    }
    buckets = join_details(rows, _mean_labels(labels), ["doc_id"], "left").groupBy(
        "threshold"
    )
    buckets = buckets.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    threshold_grid = scored.sparkSession.range(1).select(
        explode(thresholds).alias("threshold"), lit(True).alias("is_mark")
    )

    # These unpartitioned windows see at most two rows per threshold, plus one for rows that meet no threshold.
    cumulative = {
        name: zeroifnull(F.sum(name).over(Window.orderBy(desc("threshold"))))
        for name in aggregates
    }
    report = buckets.unionByName(threshold_grid, allowMissingColumns=True).select(
        "is_mark",
        "threshold",
        cumulative["rows"].alias("kept_documents"),
        cumulative["size"].alias("kept_bytes"),
        try_divide(cumulative["good"], cumulative["labelled"]).alias("precision"),
        try_divide(cumulative["good"], F.sum("good").over(Window.partitionBy())).alias(
            "recall"
        ),
    )
    return report.filter("is_mark").drop("is_mark")


def vectors(texts: pa.StringArray, dimensions: int, longest_ngram: int) -> SparseRows:
    """Vectorise non-null texts: two intercepts set to 1, and the square roots of hashed n-gram relative frequencies."""
    word_hashes, text_indices = _hash_words(texts)
    row_starts = np.arange(len(texts)) * dimensions
    length_buckets = np.frexp(np.bincount(text_indices, minlength=len(texts)))[1]
    keys = [row_starts + BIAS, row_starts + BIAS + 1 + length_buckets]
    ngrams = np.zeros(len(word_hashes) + 1, np.uint64)
    for shift in range(longest_ngram):
        ngrams = _mix_hashes(ngrams[:-1] + word_hashes[shift:])
        within_text = text_indices[: len(ngrams)] == text_indices[shift:]
        coordinates = INTERCEPTS + (
            (ngrams >> 32) * np.uint64(dimensions - INTERCEPTS) >> 32
        ).view(np.int64)
        keys.append((text_indices[shift:] * dimensions + coordinates)[within_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, coordinates = np.divmod(keys, dimensions)
    is_ngram = coordinates >= INTERCEPTS
    totals = np.where(is_ngram, np.bincount(rows, counts * is_ngram)[rows], 1)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(
        offsets,
        coordinates.astype(np.int32),
        np.sqrt(counts / totals, dtype=np.float32),
    )


def _hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, in order, and the index of the text that contains it."""
    data, offsets = to_byte_buffer(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_start = run_start_mask(byte_classes) | _IS_WORD_START_BYTE.take(data)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    offset_in_word = np.arange(len(data)) - np.repeat(
        starts, np.diff(starts, append=len(data))
    )
    hashes = np.add.reduceat(
        _mix_hashes((offset_in_word << 8 | data).view(np.uint64)), starts
    )
    is_word = byte_classes[starts] != _SPACE
    word_hashes = hashes[is_word]
    text_indices = np.searchsorted(offsets, starts[is_word], side="right") - 1
    return (
        np.where(
            run_start_mask(word_hashes) | run_start_mask(text_indices),
            word_hashes,
            _REPEAT_MARKER,
        ),
        text_indices,
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _vectorize_batches(
    texts: pa.StringArray, dimensions: int, longest_ngram: int
) -> Iterator[SparseRows]:
    for batch in split_batches_by_size(
        [pa.record_batch({"text": texts})], "text", BATCH_BYTES
    ):
        yield vectors(batch["text"], dimensions, longest_ngram)


def _mean_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    return labels_by_doc.agg(avg(col("quality").cast("int")).alias("label"))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return the distinct labelled texts with their `label`, `size` and `turn`, a hash for sharding and ordering."""
    doc_labels = materialize(_mean_labels(labels))
    # Prefilter to about twice the sample size to keep the sort cheap.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * max_labels + 100
    )
    sample = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_labels))
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(sample, "doc_id")
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .withColumns({"size": octet_length("text") + 1, "turn": xxhash64("text")})
    )


def _run_averaging_round(
    examples: DataFrame, shard_count: int, state: FtrlState
) -> FtrlState:
    """Train each shard starting from `state`, and return the average of the resulting states."""
    state_bc = broadcast_by_value(examples.sparkSession, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state = state_bc.value
        shard = shard.sort_by("turn")
        local_state = FtrlState(
            initial_state.gradients.copy(),
            initial_state.squares.copy(),
            initial_state.settings,
        )
        batches = _vectorize_batches(
            shard["text"].combine_chunks(),
            len(local_state.squares),
            local_state.settings.longest_ngram,
        )
        rows = [row for batch in batches for row in batch.rows()]
        for _ in range(local_state.settings.passes):
            for (coordinates, values), label in zip(rows, shard["label"].to_numpy()):
                local_state.update(coordinates.astype(np.intp), values, label)
        release_memory()
        changed = np.flatnonzero(local_state.gradients != initial_state.gradients)
        deltas = (local_state.gradients - initial_state.gradients)[changed], (
            local_state.squares - initial_state.squares
        )[changed]
        return pa.table(
            [changed, *deltas], names=["coordinate", "gradients", "squares"]
        )

    deltas = (
        examples.withColumn("shard", pmod("turn", lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(
            train_shard, "coordinate BIGINT, gradients DOUBLE, squares DOUBLE"
        )
    )
    # Aggregate first, so the driver collects at most one row per coordinate.
    sums = materialize(
        deltas.groupBy("coordinate").agg(
            *(F.sum(name).alias(name) for name in deltas.columns[1:])
        )
    )
    coordinates, *totals = (column.to_numpy() for column in sums.toArrow().columns)
    state_bc.unpersist()
    mean_deltas = [
        np.bincount(coordinates, total, len(state.squares)) / shard_count
        for total in totals
    ]
    return FtrlState(
        state.gradients + mean_deltas[0], state.squares + mean_deltas[1], state.settings
    )


def _predict_probability(documents: DataFrame, model: Model) -> Column:
    model_bc = broadcast_by_value(documents.sparkSession, model)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.probabilities(texts))

    return probability(text_or_empty())


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
