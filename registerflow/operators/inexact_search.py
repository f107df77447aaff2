"""Batch substring and fuzzy search over application numbers.

Neither search cross-joins requests with numbers. A number has at most 19 digits, so it has a
small, bounded set of substrings and typo variants, and an equi-join on those finds every match.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from registerflow.functions.evaluation import evaluate_once
from registerflow.operators.search import NUMBER_KEY, filter_valid_requests
from registerflow.session import task_count, estimate_task_count
from registerflow.sources.scratch import materialize

MAX_DIGITS = 19
# Only 1,111,110 digit strings exist up to this length, so they are safe to broadcast for any input.
MAX_SHORT_FRAGMENT_DIGITS = 6


def find_partial_matches(
    requests: DataFrame, register: DataFrame, max_matches: int = 10
) -> DataFrame:
    """Count substring and prefix matches for each requested fragment and return its `max_matches` smallest matches."""
    # Encode fragments as integer join keys. A leading 1 preserves leading zeros; fragments too long for that are negated.
    code_expr = f"""CASE WHEN length(fragment) < {MAX_DIGITS} THEN bigint(concat('1', fragment))
        WHEN length(fragment) = {MAX_DIGITS} THEN -bigint(fragment) END AS code"""
    fragments = materialize(
        filter_valid_requests(requests)
        .withColumnRenamed("digits", "fragment")
        .groupBy("fragment")
        .agg(count_distinct("request_id").alias("requests"), expr(code_expr))
    )
    widths = (
        fragments.filter("code IS NOT NULL")
        .agg(collect_set(length("fragment")))
        .first()[0]
    )
    # Use a multiple of the shard count so each partition belongs to one shard and emits one count per code.
    num_shards = max(2 * max_matches, 1)
    num_partitions = num_shards * ceil(estimate_task_count(register) / num_shards)
    numbers = (
        register.select(*NUMBER_KEY)
        .dropna()
        .repartition(num_partitions, *NUMBER_KEY)
        .distinct()
    )

    # Short fragments produce far more matches than there are numbers, so avoid shuffling the matches:
    # one pass counts them, and a second keeps only those that could be among the smallest.
    short_ngrams = _explode_digit_ngrams(
        numbers, [width for width in widths if width <= MAX_SHORT_FRAGMENT_DIGITS]
    )
    short_codes = broadcast(
        fragments.filter(length("fragment") <= MAX_SHORT_FRAGMENT_DIGITS).select("code")
    )
    short_counts = materialize(
        _count_short_fragment_matches(
            _keep_first_occurrences(
                short_ngrams.join(short_codes, "code", "left_semi")
            ),
            num_shards,
            max_matches,
        )
    )
    ngrams_with_bounds = short_ngrams.join(
        broadcast(short_counts.select("code", "bound")), "code"
    )
    short_candidates = _keep_first_occurrences(
        ngrams_with_bounds.filter("bound IS NULL OR application_number <= bound")
    )

    long_ngrams = _explode_digit_ngrams(
        numbers, [width for width in widths if width > MAX_SHORT_FRAGMENT_DIGITS]
    )
    long_matches = materialize(
        _keep_first_occurrences(
            long_ngrams.join(fragments.hint("merge"), "code", "left_semi")
        )
    )

    counts = (
        long_matches.groupBy("code")
        .agg(*_match_count_aggs())
        .union(short_counts.drop("bound"))
    )
    smallest_matches = (
        long_matches.union(short_candidates)
        .withColumn(
            "place", row_number().over(Window.partitionBy("code").orderBy(*NUMBER_KEY))
        )
        .filter(col("place") <= max_matches)
        .groupBy("code")
        .agg(sort_array(collect_list(*NUMBER_KEY)).alias("first_matches"))
    )
    return fragments.join(
        counts.join(smallest_matches, "code"), "code", "left"
    ).selectExpr(
        "fragment",
        "requests",
        "coalesce(match_count, 0) AS match_count",
        "coalesce(prefix_count, 0) AS prefix_count",
        "coalesce(first_matches, array()) AS first_matches",
    )


def _count_short_fragment_matches(
    matches: DataFrame, num_shards: int, max_matches: int
) -> DataFrame:
    """Count matches per `code` and compute an upper `bound` on its `max_matches` smallest matches.

    The per-shard minimums are distinct matches, so the k-th smallest of them bounds the k smallest overall.
    `bound` is null if fewer than `max_matches` shards have a match.
    """
    shard_stats = matches.groupBy(
        "code", pmod(F.hash(*NUMBER_KEY), lit(num_shards))
    ).agg(*_match_count_aggs(), F.min(*NUMBER_KEY).alias("least"))
    return shard_stats.groupBy("code").agg(
        F.sum("match_count").alias("match_count"),
        F.sum("prefix_count").alias("prefix_count"),
        get(sort_array(collect_list("least")), max_matches - 1).alias("bound"),
    )


def _match_count_aggs() -> list[Column]:
    return [
        count("*").alias("match_count"),
        count_if("is_prefix").alias("prefix_count"),
    ]


def _keep_first_occurrences(ngrams: DataFrame) -> DataFrame:
    """Keep only the first occurrence of a fragment in each number, so the number is counted once."""
    return (
        ngrams.withColumn(
            "first_start",
            evaluate_once(
                expr("instr(string(application_number), substr(string(code), 2))")
            ),
        )
        .filter("start = first_start")
        .selectExpr("code", "application_number", "start = 1 AS is_prefix")
    )


def _explode_digit_ngrams(numbers: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each number into digit n-grams of the given `widths`, with their `code` and 1-based `start` position.

    With width 2, the number 2048 yields the codes 120, 104 and 148 at positions 1, 2 and 3.
    """
    powers_of_ten = (
        f"array({', '.join(f'{10**exponent}L' for exponent in range(MAX_DIGITS))})"
    )
    code_expr = f"""if(width = {MAX_DIGITS}, if(application_number < 0, application_number, -application_number),
        {powers_of_ten}[width] + abs(application_number DIV {powers_of_ten}[size - start - width + 1] % {powers_of_ten}[width]))"""
    return (
        numbers.selectExpr(
            "*",
            "length(string(application_number)) AS size",
            "int(application_number < 0) AS signed",
        )
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .filter("width <= size - signed")
        .withColumn("start", expr("explode(sequence(signed + 1, size - width + 1))"))
        .select(*NUMBER_KEY, "start", expr(code_expr).alias("code"))
    )


def find_typo_matches(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Find listed numbers one edit away from each requested number that is not listed. `slip` is the typo type."""
    listed = (
        register.filter("application_number >= 0")
        .groupBy(*NUMBER_KEY)
        .agg(count("*").alias("listings"))
    )
    unlisted = (
        filter_valid_requests(requests)
        .select(*NUMBER_KEY)
        .distinct()
        .join(listed.hint("merge"), NUMBER_KEY, "left_anti")
    )
    listed_lengths = register.select(
        expr("collect_set(length(string(application_number)))")
    ).scalar()
    candidates = _generate_typo_candidates(
        _repartition_for_explode(unlisted).selectExpr(
            "application_number AS requested_number"
        ),
        listed_lengths,
    )
    return (
        candidates.join(listed.hint("merge"), NUMBER_KEY)
        .select("requested_number", *NUMBER_KEY, "slip", "listings")
        .distinct()
    )


def _repartition_for_explode(numbers: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise size tasks by the small input."""
    return numbers.repartition(task_count(numbers.sparkSession), xxhash64(*NUMBER_KEY))


def _generate_typo_candidates(
    requested_numbers: DataFrame, lengths: Column
) -> DataFrame:
    """Generate all numbers of the given `lengths` that are within one edit of `requested_number`."""
    # Each edit reverses a typo by deleting `cut` digits at one position and inserting `put` digits there.
    edits_expr = """inline(array(
        ('wrong_digit' AS slip, 1 AS cut, 1 AS put),
        ('swapped_digits' AS slip, 2 AS cut, 2 AS put),
        ('missing_digit' AS slip, 0 AS cut, 1 AS put),
        ('extra_digit' AS slip, 1 AS cut, 0 AS put)))"""
    replacements_expr = """explode(CASE put
        WHEN 0 THEN array('')
        WHEN 1 THEN split('0123456789', '')
        WHEN 2 THEN array(reverse(substr(text, kept + 1, 2))) END)"""
    return (
        requested_numbers.selectExpr(
            "requested_number", "string(requested_number) AS text", edits_expr
        )
        .filter(
            expr("cut <= length(text)")
            & array_contains(lengths, expr("length(text) - cut + put"))
        )
        .withColumn("kept", expr("explode(sequence(0, length(text) - cut))"))
        .withColumn("patch", expr(replacements_expr))
        .withColumn(
            "meant",
            evaluate_once(
                expr("concat(left(text, kept), patch, substr(text, kept + cut + 1))")
            ),
        )
        .filter("meant = '0' OR NOT startswith(meant, '0')")
        .selectExpr(
            "requested_number",
            "slip",
            "try_cast(meant AS BIGINT) AS application_number",
        )
    )
