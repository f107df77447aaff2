"""Skew-resistant joins.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle. An input that was just aggregated by the join key does not, so a plain join would process
the hot key in a single task. These joins use null-safe equality, which forces a separate shuffle
that AQE can split and lets null keys (such as undated periods) match. Spark decides whether to
broadcast an input based on its size. Only the bounded bit set in `split_by_bloom_filter` is
always broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from registerflow.session import task_count
from registerflow.sources.scratch import materialize

MATCHES_PER_SHARD = 64
SHARDS_PER_TASK = 4
OUTPUT_PER_SHARD = 1024
# Maximum Bloom filter size in 64-bit words. The false positive rate is 3% at one million keys.
BLOOM_FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `other` and rows whose key definitely is not.

    Each key in `other` is hashed to a single bit, so the false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = broadcast(
        other.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_details(
    df: DataFrame,
    details: DataFrame,
    key: list[str],
    how: str = "inner",
    screened: bool = False,
) -> DataFrame:
    """Join `details` to `df` on `key` using null-safe equality, adding its non-key columns.

    For inner joins and all left join types, `screened` applies a Bloom filter so that only candidate rows are
    shuffled. This helps when few rows match, but reads both inputs more than once.
    """
    if screened:
        candidates_df, unmatched_df = split_by_bloom_filter(df, details, key)
        joined = join_details(candidates_df, details, key, how)
        return (
            joined.unionByName(unmatched_df, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )
    aliases = {name: f"_other_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(details.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    details: DataFrame,
    key: str,
    how: str = "left",
    weight: Column | None = None,
) -> DataFrame:
    """Join with salting to handle output skew, which AQE cannot predict from the input sizes.

    A key's output size is its row count in `df` times the total `weight` (default 1 per row) of its `details`.
    Each key is sharded according to that size, with at most one shard per row. `df` is salted and `details`
    is replicated to every shard. `df` is read twice, and null keys never match.
    """
    spark = df.sparkSession
    details = materialize(details)
    num_partitions = max(
        task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    weights = details.select(key, lit(0), lit(1) if weight is None else weight)
    counts_and_weights = df.selectExpr(key, "1 AS rows", "0 AS weight").union(weights)
    required_shards = ceil(
        F.sum("rows") / OUTPUT_PER_SHARD * greatest(F.sum("weight"), lit(1))
    )
    capped_shards = least(
        required_shards, F.sum("rows"), lit(SHARDS_PER_TASK * num_partitions)
    )
    hot_keys = (
        counts_and_weights.groupBy(key)
        .agg(capped_shards.alias("_shard"))
        .filter("_shard > 1")
    )

    num_shards = coalesce("_shard", lit(1))
    salted = join_details(df, hot_keys, [key], "left").withColumn(
        "_shard", pmod(xxhash64(*df.columns), num_shards)
    )
    replicated = join_details(details, hot_keys, [key], "left").withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    joined = salted.repartition(num_partitions, key, "_shard").join(
        replicated.hint("merge"), [key, "_shard"], how
    )
    return joined.select(*df.columns, *details.drop(key).columns)


def semi_join(
    df: DataFrame,
    other: DataFrame,
    key: list[str],
    unique: bool = False,
    screened: bool = False,
) -> DataFrame:
    """Return the rows whose key is in `other`. Keys in `other` are deduplicated first unless `unique` is set."""
    return join_details(
        df, _select_distinct_keys(other, key, unique), key, "left_semi", screened
    )


def anti_join(
    df: DataFrame,
    other: DataFrame,
    key: list[str],
    unique: bool = False,
    screened: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in `other`, the complement of `semi_join`."""
    return join_details(
        df, _select_distinct_keys(other, key, unique), key, "left_anti", screened
    )


def fan_out(df: DataFrame, other: DataFrame, key: list[str], crowd: str) -> DataFrame:
    """Run a salted inner join for high fan-out cases, where input sizes do not reveal the output skew.

    `crowd` names a column on both sides that holds the key's row count in `other`. Rows of `df` with
    hot keys are salted into shards, and the matching rows of `other` are replicated to every shard.
    """
    num_partitions = task_count(df.sparkSession)
    num_shards = least(ceil(col(crowd) / MATCHES_PER_SHARD), lit(num_partitions))
    salted = df.withColumn(
        "_shard", pmod(xxhash64(*df.columns), num_shards)
    ).repartition(num_partitions, *key, "_shard")
    replicated = other.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    ).drop(crowd)
    return salted.join(replicated.hint("merge"), [*key, "_shard"]).drop("_shard")


def _select_distinct_keys(df: DataFrame, key: list[str], unique: bool) -> DataFrame:
    return df.select(*key) if unique else df.select(*key).distinct()
