"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Every feature has its own learning rate, and the L1 penalty keeps most weights at exactly zero, so the
model is small enough to broadcast.

Nearly all of a text's thousands of features are noise that would cause overfitting, so a G-test over all
labelled texts selects those associated with the labels. The selected features are hashed to a fixed number
of dimensions. The encoded examples are compact, so large shards are trained in parallel and their weights averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from registerflow.llm.arrays import (
    run_start_mask,
    iter_list_rows,
    release_memory,
    split_batches_by_size,
)
from registerflow.llm.expressions import text_or_empty
from registerflow.llm.sharing import broadcast_by_value
from registerflow.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# The word offsets that make up a feature: unigrams, bigrams, trigrams, and pairs that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

# Minimum G statistic for a feature to be selected (0.1% significance level).
G_TEST_THRESHOLD = 10.83
BATCH_WORDS = 1 << 18

_BIAS_FEATURE = 0
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The Bloom filter has 2^25 bits. Each feature sets two, indexed by its hash shifted right by these amounts.
_BLOOM_FILTER_BITS = 1 << 25
_BLOOM_FILTER_SHIFTS = (39, 14)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for `train`."""

    max_labels: int = 50_000
    """Maximum number of labelled ids to train on, sampled by a hash of the id."""
    max_weights: int = 1 << 22
    """Number of dimensions the selected features are hashed to. This bounds the model's broadcast size."""
    shard_bytes: int = 12 << 20
    """Target size of the encoded examples that one task trains on."""
    epochs: int = 10
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    """The L1 penalty, per epoch."""
    l2: float = 0.01
    dropout: float = 0.3
    """Probability of dropping a penalised feature from an update, so co-occurring insults are learnt independently."""


@dataclass(frozen=True)
class Sieve:
    """A fixed-size Bloom filter over feature hashes. False positives are rare, and false negatives never occur."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the `feature` column, collecting at most one row per 64 bits to the driver."""
        bit_positions = array(
            *(
                shiftright("feature", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
                for shift in _BLOOM_FILTER_SHIFTS
            )
        )
        by_block = df.select(explode(bit_positions).alias("place")).groupBy(
            expr("place DIV 64")
        )
        bitmasks = materialize(
            by_block.agg(expr("bit_or(shiftleft(1L, int(place % 64)))")).toDF(
                "cell", "bits"
            )
        ).toArrow()
        bits = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the feature hashes that the filter might contain."""
        for shift in _BLOOM_FILTER_SHIFTS:
            bit_positions = hashes >> shift & _BLOOM_FILTER_BITS - 1
            hashes = hashes[
                self.bits[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
            ]
        return hashes


@dataclass(frozen=True)
class Encoding:
    """A feature hasher that maps the selected features to a fixed number of dimensions."""

    admitted: Sieve
    dimensions: int

    def coordinates(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of a text's active features, always including the bias."""
        return np.union1d(
            1
            + self.admitted.passing(extract_features(word_hashes))
            % (self.dimensions - 1),
            [_BIAS_FEATURE],
        )


@dataclass(frozen=True)
class Model:
    """A sparse model: the feature encoding, and the sorted indices and values of the non-zero weights."""

    encoding: Encoding
    coordinates: np.ndarray
    weights: np.ndarray

    def probability(self, word_hashes: np.ndarray) -> float:
        """Return the probability that a text is toxic, given its word hashes. An empty model returns 0."""
        if not len(self.coordinates):
            return 0.0
        return _sigmoid(
            self.weights[
                _find_sorted_indices(
                    self.coordinates, self.encoding.coordinates(word_hashes)
                )
            ].sum()
        )


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Train on the full text of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Label rows containing a null are ignored. Identical texts are deduplicated and take the majority label,
    with ties counting as toxic. Null text is treated as empty, and other columns are ignored. Returns an
    empty model if there are no examples.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        doc_labels.agg(avg(col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = broadcast(_bounded_sample(doc_labels, config.max_labels))
    texts = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg((avg("toxic") >= 0.5).alias("toxic"), xxhash64("text").alias("turn"))
    )
    texts = texts.select("turn", "toxic", _word_hashes(col("text")).alias("words"))
    encoding = Encoding(Sieve.of(_select_features(texts)), config.max_weights)
    broadcast_encoding = broadcast_by_value(documents.sparkSession, encoding)

    @arrow_udf("array<bigint>")
    def encode_features(word_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_encoding.value.coordinates, iter_list_rows(word_hashes)),
            pa.list_(pa.int64()),
        )

    examples = materialize(
        texts.select("turn", "toxic", encode_features("words").alias("coordinates"))
    )
    total_bytes = examples.agg(
        zeroifnull(F.sum(size("coordinates") * np.int64().itemsize))
    ).first()[0]
    shard_count = max(1, ceil(total_bytes / config.shard_bytes))
    weights = (
        examples.withColumn("shard", pmod("turn", lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, config),
            "coordinate BIGINT, weight DOUBLE",
        )
        .groupBy("coordinate")
        .agg((F.sum("weight") / shard_count).alias("weight"))
    )
    return Model(
        encoding,
        *(
            column.to_numpy()
            for column in weights.toArrow().sort_by("coordinate").columns
        ),
    )


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add or replace `score`, the probability that the text is toxic. Long texts are not truncated.

    The score depends only on the text, so identical texts score the same. Null text is treated as empty and
    gets the model's prior. Other columns are preserved, and empty input gives empty output.
    """
    return documents.withColumn("score", _predict_probability(documents, model))


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Edge cases are handled as in `score`."""
    return documents.filter(_predict_probability(documents, model) < threshold)


def extract_features(word_hashes: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct feature hashes for a sequence of word hashes."""
    word_hashes = word_hashes.astype(np.int64)
    ngram_hashes = []
    for pattern_index, offsets in enumerate(NGRAM_OFFSETS):
        ngram_count = max(len(word_hashes) - offsets[-1], 0)
        hashes = word_hashes[:ngram_count] + pattern_index
        for offset in offsets[1:]:
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + ngram_count]
            )
        ngram_hashes.append(hashes)
    hashes = np.sort(np.concatenate(ngram_hashes) * _HASH_MULTIPLIER)
    return hashes[run_start_mask(hashes)]


def _bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest `doc_id` hashes, prefiltering to keep the final sort small."""
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= (2 * limit + 100) / max(df.count(), 1))
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def _select_features(texts: DataFrame) -> DataFrame:
    """Select each `feature` that occurs in at least two toxic texts and passes a G-test against all texts' labels.

    The few toxic texts are counted first. A Bloom filter of their recurring features keeps most others out of the shuffle.
    """
    total_count, toxic_count = texts.agg(count("*"), count_if("toxic")).first()
    candidate_filter = Sieve.of(
        _feature_counts(texts.filter("toxic")).filter("in_toxic >= 2")
    )
    in_toxic = col("in_toxic")
    in_all = col("in_all")
    contingency_cells = [
        (observed, marginal * float(class_count) / total_count)
        for in_class, class_count in (
            (in_toxic, toxic_count),
            (in_all - in_toxic, total_count - toxic_count),
        )
        for observed, marginal in (
            (in_class, in_all),
            (class_count - in_class, total_count - in_all),
        )
    ]
    g_statistic = 2 * sum(
        zeroifnull(observed * log(try_divide(observed, expected)))
        for observed, expected in contingency_cells
    )
    return _feature_counts(texts, candidate_filter).filter(
        (in_toxic >= 2) & (g_statistic >= G_TEST_THRESHOLD)
    )


def _feature_counts(texts: DataFrame, bloom_filter: Sieve | None = None) -> DataFrame:
    """Compute the document frequencies `in_all` and `in_toxic` of each `feature` passing the optional Bloom filter."""
    broadcast_filter = broadcast_by_value(texts.sparkSession, bloom_filter)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "words", BATCH_WORDS):
            doc_features = [
                extract_features(word_hashes)
                for word_hashes in iter_list_rows(batch["words"])
            ]
            doc_features = (
                doc_features
                if broadcast_filter.value is None
                else list(map(broadcast_filter.value.passing, doc_features))
            )
            unique_features, inverse_indices, in_all = np.unique(
                np.concatenate(doc_features), return_inverse=True, return_counts=True
            )
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False),
                list(map(len, doc_features)),
            )
            in_toxic = np.bincount(
                inverse_indices[is_toxic], minlength=len(unique_features)
            )
            yield pa.record_batch(
                {"feature": unique_features, "in_all": in_all, "in_toxic": in_toxic}
            )

    partial_counts = texts.select("toxic", "words").mapInArrow(
        count_features, "feature BIGINT, in_all BIGINT, in_toxic BIGINT"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("in_all", "in_toxic"))
    )


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of `values` in a non-empty sorted array, skipping values that are not found."""
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return indices[sorted_array[indices] == values]


def _word_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), lambda word: F.hash(word)
    )


def _predict_probability(documents: DataFrame, model: Model) -> Column:
    broadcast_model = broadcast_by_value(documents.sparkSession, model)

    @arrow_udf("double")
    def predict_batch(word_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.probability, iter_list_rows(word_hashes)),
            pa.float64(),
        )

    return predict_batch(_word_hashes(text_or_empty()))


def _sigmoid(logit: float) -> float:
    return (1 + tanh(logit / 2)) / 2


def _train_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one shard and return the indices and values of its non-zero weights."""
    shard = shard.sort_by("turn")
    examples = list(iter_list_rows(shard["coordinates"].combine_chunks()))
    feature_indices = np.unique(np.concatenate(examples))
    l1_penalties = np.where(feature_indices == _BIAS_FEATURE, 0.0, config.l1)
    weights = fit_ftrl(
        [_find_sorted_indices(feature_indices, example) for example in examples],
        shard["toxic"].to_pylist(),
        l1_penalties,
        config,
    )
    release_memory()
    return pa.table(
        {"coordinate": feature_indices[weights != 0], "weight": weights[weights != 0]}
    )


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[bool],
    l1_penalties: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit one weight per entry of `l1_penalties` with FTRL-proximal. Each example lists its active feature indices."""
    linear_terms = np.zeros(len(l1_penalties))
    squared_grad_sums = np.zeros(len(l1_penalties))

    def compute_weights(
        z: np.ndarray, sqrt_n: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / (
            (config.beta + sqrt_n) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for epoch in range(1, config.epochs + 1):
        for example, label in zip(examples, labels):
            active_indices = example[
                (rng.random(len(example)) >= config.dropout)
                | (l1_penalties[example] == 0)
            ]
            z, n = linear_terms[active_indices], squared_grad_sums[active_indices]
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n, epoch * l1_penalties[active_indices])
            gradient = _sigmoid(weights.sum()) - label
            squared_grad_sums[active_indices] = n = n + gradient**2
            linear_terms[active_indices] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / config.alpha * weights
            )
    return compute_weights(
        linear_terms, np.sqrt(squared_grad_sums), config.epochs * l1_penalties
    )
