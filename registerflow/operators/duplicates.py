"""Detect duplicate files in the register: exact copies, near-duplicate editions and their clusters.

Two files are similar if their sets of application numbers have a Jaccard similarity of at least 0.5,
i.e. 3 * shared >= size_a + size_b. Similar pairs are found exactly by prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008): with numbers ordered by frequency,
the overlap cannot exceed what remains of either file from their rarest shared number onwards. Only a
file's rarer numbers therefore generate candidates, and a number that appears in many unrelated files
generates none. Files that are indistinguishable to all other files are grouped, and only one
representative per group is searched. Where even the rarer numbers are frequent, files are joined on
multi-number `signatures`.

Files with overlapping prefixes are then compared by bitmaps, in which each number flips one bit (Sandes
et al., "Bitmap Filter", 2020). The Hamming distance between two bitmaps is a lower bound on the size of
the files' symmetric difference, which prunes nearly all unrelated pairs before they are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from registerflow.operators import signatures
from registerflow.operators.components import find_connected_components
from registerflow.operators.joins import (
    join_details,
    salted_join,
    fan_out,
    semi_join,
    anti_join,
)
from registerflow.operators.search import NUMBER_KEY
from registerflow.sources.scratch import materialize

FILE_KEY = ["source_file"]

HUBS_PER_NUMBER = 3
BITMAP_WORDS = 8

_HAMMING_DISTANCE_EXPR = " + ".join(
    f"bit_count(anchor.bitmap[{word}] ^ entry.bitmap[{word}])"
    for word in range(BITMAP_WORDS)
)
_MAX_OVERLAP_EXPR = f"least(anchor.remaining, entry.remaining, (anchor.numbers + entry.numbers - ({_HAMMING_DISTANCE_EXPR})) DIV 2)"
_CANDIDATE_CONDITION = f"3 * {_MAX_OVERLAP_EXPR} >= anchor.size + entry.size"


def find_republished_files(register: DataFrame) -> DataFrame:
    """Find files whose numbers and decisions exactly match those of an earlier loaded `original_file`.

    Identical files have the same min and max row hash, which can be computed in one pass without shuffling
    rows. The few files that match on both are then compared by a SHA-256 digest of their row set.
    """
    row_hash = xxhash64("application_number", "decision")
    file_stats = materialize(
        register.groupBy(*FILE_KEY).agg(
            xxhash64(F.min(row_hash), F.max(row_hash)).alias("extremes"),
            F.min("processed_date").alias("loaded_at"),
            count("*").alias("records"),
        )
    )
    candidates = semi_join(
        file_stats,
        file_stats.groupBy("extremes").count().filter("count > 1"),
        ["extremes"],
    )

    candidate_rows = (
        semi_join(register, candidates, FILE_KEY)
        .select(*FILE_KEY, *NUMBER_KEY, "decision")
        .distinct()
    )
    file_digests = materialize(
        file_stats.join(
            candidate_rows.groupBy(*FILE_KEY).agg(_content_digest()), FILE_KEY
        )
    )

    originals = file_digests.groupBy("digest").agg(
        min_by(*FILE_KEY, struct("loaded_at", *FILE_KEY)).alias("original_file")
    )
    return (
        join_details(file_digests, originals, ["digest"])
        .filter("source_file != original_file")
        .select("source_file", "original_file", "records")
    )


def similar_files(register: DataFrame) -> DataFrame:
    """Return all pairs of similar files, with their similarity and counts of shared numbers and changed decisions."""
    shared = _get_shared_listings(register)
    file_groups = _group_equivalent_files(register, shared)
    within_group_pairs = file_groups.filter(
        "source_file = leader AND twins > 1 AND 3 * numbers >= 2 * size"
    ).selectExpr("leader", "leader", "numbers", "numbers / (2 * size - numbers)", "0")
    ranked = _rank_by_frequency(shared, file_groups)
    pairs = _verify(
        _generate_candidate_pairs(_build_prefix_index(ranked, file_groups), ranked),
        shared,
    ).union(within_group_pairs)

    left_members = join_details(
        file_groups.selectExpr("leader AS file_a", "source_file AS one"),
        pairs,
        ["file_a"],
    )
    right_members = file_groups.selectExpr(
        "leader AS file_b", "source_file AS other", "twins"
    )
    left_with_fan_out = join_details(
        left_members, right_members.filter("other = file_b").drop("other"), ["file_b"]
    )
    return (
        fan_out(left_with_fan_out, right_members, ["file_b"], crowd="twins")
        .filter("file_a != file_b OR one < other")
        .selectExpr(
            "least(one, other) AS file_a",
            "greatest(one, other) AS file_b",
            *pairs.columns[2:],
        )
    )


def edition_families(register: DataFrame) -> DataFrame:
    """Assign each file to a `family`, a cluster of transitively similar files, and add its size and latest file.

    Clustering needs only enough edges to connect each component, so large groups of near-duplicates
    are never compared pairwise. Files are first compared with a few hub files. Only files that are
    still in different clusters are then compared with each other, which keeps the result exact.
    """
    shared = _get_shared_listings(register)
    file_groups = _group_equivalent_files(register, shared)
    ranked = _rank_by_frequency(shared, file_groups)
    entries = _build_prefix_index(ranked, file_groups)

    def get_verified_edges(candidates: DataFrame) -> DataFrame:
        return _verify(candidates, shared).select("file_a", "file_b")

    roots = find_connected_components(
        get_verified_edges(_generate_hub_candidates(entries))
    )
    edges = materialize(
        get_verified_edges(
            _generate_cross_cluster_candidates(entries, ranked, roots)
        ).union(roots)
    )

    # Equivalent files share a cluster if they are similar to each other or their representative matches another file.
    matched_groups = semi_join(
        file_groups,
        edges.selectExpr("explode(array(file_a, file_b)) AS leader"),
        ["leader"],
    )
    member_edges = matched_groups.union(
        file_groups.filter("3 * numbers >= 2 * size")
    ).select("source_file", "leader")
    roots = find_connected_components(edges.union(member_edges))

    files = register.groupBy(*FILE_KEY).agg(F.max("processed_date").alias("loaded_at"))
    members = materialize(_with_cluster_id(files, "source_file", roots))
    clusters = members.groupBy("family").agg(
        count("*").alias("family_size"),
        max_by(*FILE_KEY, struct("loaded_at", *FILE_KEY)).alias("latest_file"),
    )
    return join_details(members, clusters, ["family"]).drop("loaded_at")


def drop_superseded_editions(register: DataFrame) -> DataFrame:
    """Keep only the rows of each cluster's latest edition, so republished and revised lists are counted once."""
    superseded = materialize(
        edition_families(register)
        .filter("source_file != latest_file")
        .select(*FILE_KEY)
    )
    return anti_join(register, superseded, FILE_KEY, unique=True)


def _with_cluster_id(rows: DataFrame, file: str, roots: DataFrame) -> DataFrame:
    labelled = join_details(rows.withColumn("node", col(file)), roots, ["node"], "left")
    return labelled.withColumn("family", coalesce("root", "node")).drop("node", "root")


def _get_shared_listings(register: DataFrame) -> DataFrame:
    """Return one row per file and number for numbers with multiple `listings`, since only those can be shared."""
    repeated_numbers = (
        register.groupBy(*NUMBER_KEY)
        .agg(count("*").alias("listings"))
        .filter("listings > 1")
    )
    return materialize(
        join_details(register, repeated_numbers, NUMBER_KEY)
        .groupBy(*NUMBER_KEY, *FILE_KEY, "listings")
        .agg(F.min("decision").alias("decision"), count("*").alias("copies"))
    )


def _content_digest() -> Column:
    """Aggregate distinct (number, decision) pairs into an order-independent 240-bit digest."""
    sha_expr = "sha2(concat(application_number, ' ', decision), 256)"
    chunk_exprs = [
        f"bit_xor(bigint(conv(substr({sha_expr}, {start}, 15), 16, 10)))"
        for start in range(1, 61, 15)
    ]
    return expr(f"concat_ws(' ', {', '.join(chunk_exprs)}) AS digest")


def _bitmap_signature() -> Column:
    """Aggregate distinct numbers into a bitmap of 64-bit words, flipping one bit per number."""
    bit_index_expr = f"int(pmod(xxhash64(application_number), {64 * BITMAP_WORDS}))"
    word_exprs = [
        f"bit_xor(if({bit_index_expr} DIV 64 = {word}, shiftleft(1L, {bit_index_expr} % 64), 0))"
        for word in range(BITMAP_WORDS)
    ]
    return expr(f"array({', '.join(word_exprs)}) AS bitmap")


def _group_equivalent_files(register: DataFrame, shared: DataFrame) -> DataFrame:
    """Return files with enough shared `numbers` to have a match, with their `size` and shared-number `bitmap`.

    Files with the same size and shared listings form a group. `twins` is the group's file count, and
    `leader` is its representative, the file whose name sorts first.
    """
    shared_stats = shared.groupBy(*FILE_KEY).agg(
        count("*").alias("numbers"),
        expr("sum(copies - 1) AS repeats"),
        _content_digest(),
        _bitmap_signature(),
    )
    eligible_files = materialize(
        shared_stats.join(register.groupBy(*FILE_KEY).count(), FILE_KEY)
        .selectExpr(*FILE_KEY, "numbers", "count - repeats AS size", "digest", "bitmap")
        .filter("2 * numbers >= size")
    )
    groups = eligible_files.groupBy("digest", "size").agg(
        F.min(*FILE_KEY).alias("leader"), count("*").alias("twins")
    )
    return materialize(
        join_details(eligible_files, groups, ["digest", "size"]).drop("digest")
    )


def _rank_by_frequency(shared: DataFrame, file_groups: DataFrame) -> DataFrame:
    """Rank each representative's shared numbers. `remaining` counts the file's numbers that are at least as frequent."""
    listings = semi_join(
        shared, file_groups.filter("source_file = leader"), FILE_KEY, unique=True
    )
    # The window has one row per distinct frequency, so it stays small regardless of file size.
    frequency_window = Window.partitionBy(*FILE_KEY).orderBy(desc("listings"))
    remaining_counts = listings.groupBy(*FILE_KEY, "listings").agg(
        F.sum(count("*")).over(frequency_window).alias("remaining")
    )
    return join_details(
        shared.select(*FILE_KEY, *NUMBER_KEY, "listings"),
        remaining_counts,
        [*FILE_KEY, "listings"],
    )


def _build_prefix_index(ranked: DataFrame, file_groups: DataFrame) -> DataFrame:
    """Index each representative's prefix: the numbers that could be the rarest one shared with a similar file.

    `entry` holds the file's metadata. `anchors` is true if enough numbers remain to match a file of equal size.
    """
    ranked_with_stats = join_details(
        ranked, file_groups.select(*FILE_KEY, "size", "numbers", "bitmap"), FILE_KEY
    )
    return materialize(
        ranked_with_stats.filter("2 * remaining >= size").selectExpr(
            *NUMBER_KEY,
            "listings",
            "struct(size, source_file AS file, remaining, numbers, bitmap) AS entry",
            "3 * remaining >= 2 * size AS anchors",
        )
    )


def _generate_candidate_pairs(entries: DataFrame, ranked: DataFrame) -> DataFrame:
    """Generate candidate pairs by matching smaller files against larger ones, with no false negatives."""
    return _to_candidate_pairs(
        signatures.meetings(
            entries.filter("anchors"), entries, NUMBER_KEY, ranked
        ).filter("anchor < entry")
    )


def _generate_hub_candidates(entries: DataFrame) -> DataFrame:
    """Pair each file with a few hub files sampled per number. Large clusters are likely to contain a hub."""
    sample_aggs = [
        min_by("entry", xxhash64("entry.file", *NUMBER_KEY, lit(seed)))
        for seed in range(HUBS_PER_NUMBER)
    ]
    hubs = (
        entries.filter("anchors")
        .groupBy(*NUMBER_KEY)
        .agg(array_distinct(array(*sample_aggs)).alias("hubs"))
    )
    return _to_candidate_pairs(
        join_details(entries, hubs, NUMBER_KEY)
        .withColumn("anchor", explode("hubs"))
        .filter("anchor != entry")
    )


def _generate_cross_cluster_candidates(
    entries: DataFrame, ranked: DataFrame, roots: DataFrame
) -> DataFrame:
    """Generate the cross-cluster subset of `_generate_candidate_pairs` without self-joining a number's largest cluster."""
    labelled = materialize(_with_cluster_id(entries, "entry.file", roots))
    cluster_sizes = labelled.filter("anchors").groupBy(*NUMBER_KEY, "family").count()
    largest_clusters = cluster_sizes.groupBy(*NUMBER_KEY).agg(
        max_by("family", struct("count", "family")).alias("largest")
    )
    cluster_entries = join_details(labelled, largest_clusters, NUMBER_KEY).withColumn(
        "entry", col("entry").withField("family", col("family"))
    )
    anchors = cluster_entries.filter("anchors").withColumn(
        "in_largest", expr("family = largest")
    )
    probes = cluster_entries.withColumn(
        "in_largest",
        expr("explode(if(family = largest, array(false), array(false, true)))"),
    )
    prefix_matches = signatures.meetings(
        anchors, probes, [*NUMBER_KEY, "in_largest"], ranked
    )
    return _to_candidate_pairs(
        prefix_matches.filter("anchor.family != entry.family AND anchor < entry")
    )


def _to_candidate_pairs(prefix_matches: DataFrame) -> DataFrame:
    return prefix_matches.filter(_CANDIDATE_CONDITION).selectExpr(
        "least(anchor.file, entry.file) AS file_a",
        "greatest(anchor.file, entry.file) AS file_b",
        "anchor.size + entry.size AS sizes",
    )


def _verify(candidates: DataFrame, shared: DataFrame) -> DataFrame:
    """Keep candidates whose exact overlap meets the threshold. Uses joins so that no file has to fit in one row."""
    side_a, side_b = (
        shared.selectExpr(
            *NUMBER_KEY, f"source_file AS file_{side}", f"decision AS decision_{side}"
        )
        for side in "ab"
    )
    return (
        join_details(
            salted_join(side_a, candidates.distinct(), "file_a", "inner"),
            side_b,
            [*NUMBER_KEY, "file_b"],
        )
        .groupBy("file_a", "file_b", "sizes")
        .agg(
            count("*").alias("shared_numbers"),
            expr("count(*) / (sizes - count(*)) AS similarity"),
            expr("count_if(decision_a != decision_b) AS changed_decisions"),
        )
        .filter("3 * shared_numbers >= sizes")
        .drop("sizes")
    )
