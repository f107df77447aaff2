"""Generate candidate pairs of similar files by prefix filtering, without pairing all files that share a number.

With application numbers ordered by ascending frequency, the overlap of two similar files starts with the
same sequence of numbers in both. Each file is therefore assigned to a bucket for every `signature`, that
is, every sequence of numbers that could be a prefix of its overlap with a similar file.

Signatures start at length one. A bucket is split by the next number only if it is skewed and splitting
reduces the candidate pairs, which it does for unrelated files but not for near-duplicates. The decision
applies to all files in the bucket, so no similar pair is lost either way.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from registerflow.operators.joins import (
    join_details,
    salted_join,
    fan_out,
    semi_join,
    anti_join,
)
from registerflow.sources.scratch import materialize

# Buckets with at most this many candidate pairs are not worth splitting.
FEW_MEETINGS = 1024

_BUCKET_KEY = ["length", "signature"]
_RANK_EXPR = "struct(listings, application_number)"


def meetings(
    anchors: DataFrame, probes: DataFrame, key: list[str], ranked: DataFrame
) -> DataFrame:
    """Return candidate pairs of an `anchor` and a probe `entry`.

    Each probe is paired with every similar anchor of equal or smaller size that has the same `key`.

    Both inputs have a row for each `application_number` that could be the rarest shared one, with its
    `listings` count and the file's `entry`: its `file`, `size`, shared `numbers` and how many of them are
    `remaining`. `ranked` holds all shared numbers of every `source_file`, each with `listings` and `remaining`.
    """
    members = _split_skewed_buckets(
        _with_bucket_load(_build_initial_buckets(anchors, probes, key)), ranked
    )
    bucket_anchors = members.filter("is_anchor").selectExpr(
        *_BUCKET_KEY, "crowd", "entry AS anchor"
    )
    return fan_out(
        members.filter("NOT is_anchor"), bucket_anchors, _BUCKET_KEY, crowd="crowd"
    ).select("anchor", "entry")


def _build_initial_buckets(
    anchors: DataFrame, probes: DataFrame, key: list[str]
) -> DataFrame:
    """Bucket anchors and probes by length-one signatures, with the minimum required overlap as `needed`.

    Similar files differ in size by at most a factor of two, so buckets are separated into power-of-two size
    classes. A probe is assigned to its own class and the next smaller one, which keeps very large lists from
    adding load to buckets of small ones.
    """
    size_class = "shiftleft(1L, length(bin(entry.size)) - 1)"
    anchors = anchors.selectExpr(
        "*",
        "true AS is_anchor",
        f"{size_class} AS scale",
        "entry.size AS least_partner",
    )
    probes = probes.selectExpr(
        "*",
        "false AS is_anchor",
        f"explode(array({size_class}, {size_class} DIV 2)) AS scale",
    )
    probes = probes.withColumn(
        "least_partner", expr("greatest(scale, (entry.size + 1) DIV 2)")
    )
    columns = [
        "1 AS length",
        f"xxhash64(scale, {', '.join(key)}) AS signature",
        f"{_RANK_EXPR} AS last",
        "(entry.size + least_partner + 2) DIV 3 AS needed",
        "is_anchor",
        "entry",
    ]
    return (
        anchors.selectExpr(*columns)
        .union(probes.selectExpr(*columns))
        .filter("entry.remaining >= needed")
    )


def _with_bucket_load(members: DataFrame) -> DataFrame:
    """Keep members of buckets that pair different files, adding the anchor count (`crowd`) and pair count (`load`).

    A bucket is flagged as skewed (`crowded`) if its pair count exceeds both `FEW_MEETINGS` and the number
    of listings that splitting it would have to read.
    """
    bucket_stats = members.groupBy("signature").agg(
        expr("count_if(is_anchor) AS crowd"),
        expr("double(count_if(is_anchor)) * count_if(NOT is_anchor) AS load"),
        expr("sum(double(entry.numbers)) AS reading"),
        expr("min(entry.file) < max(entry.file) AS several"),
    )
    candidate_buckets = bucket_stats.filter("several AND load > 0").selectExpr(
        "signature",
        "crowd",
        "load",
        f"load > greatest(reading, {FEW_MEETINGS}) AS crowded",
    )
    return materialize(join_details(members, candidate_buckets, ["signature"]))


def _split_skewed_buckets(members: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the final bucket members, extending signatures by one number per pass until no bucket benefits."""
    final_parts = []
    for length in count(1):
        skewed = members.filter("crowded")
        # Files whose signature alone meets the required overlap may share no further number, so pair them here too.
        final_parts.append(members.filter("NOT crowded OR needed <= length"))
        if skewed.isEmpty():
            return reduce(
                DataFrame.union,
                (
                    part.select(*_BUCKET_KEY, "crowd", "is_anchor", "entry")
                    for part in final_parts
                ),
            )
        child_members = _with_bucket_load(
            materialize(_extended(skewed, ranked, length))
        )
        pair_counts = (
            child_members.filter("NOT is_anchor")
            .groupBy("parent", "parent_load")
            .agg(F.sum("crowd").alias("load"))
        )
        rejected_splits = materialize(
            pair_counts.filter("load >= parent_load").select("parent")
        )
        final_parts.append(
            semi_join(
                skewed.filter("needed > length"),
                rejected_splits.toDF("signature"),
                ["signature"],
                unique=True,
            )
        )
        members = anti_join(child_members, rejected_splits, ["parent"], unique=True)


def _extended(members: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    """Extend each member's signature once per later-ranked number in its file that still allows enough overlap."""
    parents = members.selectExpr(
        "signature",
        "load",
        "last",
        "needed",
        "is_anchor",
        "entry",
        "entry.file AS source_file",
    )
    return (
        salted_join(
            parents, semi_join(ranked, parents, ["source_file"]), "source_file", "inner"
        )
        .filter(f"{_RANK_EXPR} > last AND {length} + remaining >= needed")
        .selectExpr(
            f"{length + 1} AS length",
            "xxhash64(signature, application_number) AS signature",
            f"{_RANK_EXPR} AS last",
            *[
                "needed",
                "is_anchor",
                "entry",
                "signature AS parent",
                "load AS parent_load",
            ],
        )
    )
