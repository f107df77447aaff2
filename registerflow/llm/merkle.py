"""Merkle manifest with a single root hash for a corpus and an inclusion proof for each document.

Each source has a tree over its documents, and a top-level tree combines their subroots into the root.
Nodes are stored as rows that reference their parents. To verify documents, a recursive query traverses
the path from each leaf to the root, collects the sibling hashes, and combines them with the document's
hash. The recomputed root matches the manifest's root only if the document is unchanged.

Texts are hashed map-side, so only digests are shuffled. Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    overlay,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from registerflow.operators.joins import join_details, semi_join, anti_join
from registerflow.operators.ordering import with_row_number
from registerflow.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32

# Id of the top-level tree built over the subroots. Per-source trees are numbered from 0.
TOP_TREE = -1
# Every path joins to the root. To avoid skew, ancestors are replicated per lane (a bucket of consecutive leaves).
LEAVES_PER_LANE = 4096

_LEFT_SIBLINGS_SQL = f"substring(parent.children, 1, climb.slot * {DIGEST_BYTES})"
_RIGHT_SIBLINGS_SQL = (
    f"substring(parent.children, (climb.slot + 1) * {DIGEST_BYTES} + 1)"
)
# LIMIT ALL disables Spark's row limit for recursive queries.
_VERIFY_PATH_SQL = f"""
    WITH RECURSIVE climb (claim, lane, link, slot, siblings, folded) AS (
        SELECT claim, lane, parent, slot, siblings, claimed FROM {{claims}}
        UNION ALL
        SELECT /*+ MERGE(parent) */ climb.claim, climb.lane, parent.parent, parent.slot,
            concat(climb.siblings, {_LEFT_SIBLINGS_SQL}, {_RIGHT_SIBLINGS_SQL}),
            unhex(sha2(lower(hex(concat({_LEFT_SIBLINGS_SQL}, climb.folded, {_RIGHT_SIBLINGS_SQL}))), 256))
        FROM climb JOIN {{ancestors}} AS parent ON climb.link = parent.node AND climb.lane = parent.lane
    )
    SELECT claim, siblings, folded FROM (SELECT * FROM climb LIMIT ALL) WHERE link IS NULL
"""

# Marks where the hash from the level below is inserted among the siblings in an inclusion proof.
PROOF_PLACEHOLDER = "*"
_PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb (doc_id, lane, link, slot, runs) AS (
        SELECT doc_id, lane, parent, slot, '' FROM {{leaves}}
        UNION ALL
        SELECT /*+ MERGE(parent) */ climb.doc_id, climb.lane, parent.parent, parent.slot,
            concat(climb.runs, ' ', hex({_LEFT_SIBLINGS_SQL}), '{PROOF_PLACEHOLDER}', hex({_RIGHT_SIBLINGS_SQL}))
        FROM climb JOIN {{ancestors}} AS parent ON climb.link = parent.node AND climb.lane = parent.lane
    )
    SELECT doc_id, array_remove(split(lower(runs), ' '), '') AS certificate
    FROM (SELECT * FROM climb LIMIT ALL) WHERE link IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """A corpus's Merkle tree nodes, its hex-encoded root, and the fields hashed into each leaf.

    Each row of `nodes` has a `node` key (`tree`, `level`, `place`), its `parent` key, its `slot` among the
    parent's children, its `digest`, and the leaf range it spans (`first_leaf` to `last_leaf`). Leaves have
    a `doc_id`, and internal nodes have the digests of their `children`. Digests are stored as bytes.
    """

    nodes: DataFrame
    root: str | None
    fields: tuple[str, ...]

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last, so a partial write cannot be loaded."""
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata_cols = [
            lit(self.root).cast("string").alias("root"),
            lit(list(self.fields)).alias("fields"),
        ]
        self.nodes.sparkSession.range(1, numPartitions=1).select(
            *metadata_cols
        ).write.parquet(f"{folder}/root")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by `save`."""
        root, fields = spark.read.parquet(f"{folder}/root").first()
        return cls(spark.read.parquet(f"{folder}/nodes"), root, tuple(fields))

    def leaves(self) -> DataFrame:
        """Return the leaf nodes, one per document."""
        return self.nodes.filter("node.level = 0")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    string_cols = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    )
    return unhex(
        sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)
    )


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> Manifest:
    """Build a Merkle tree with one leaf per row. Each parent hashes up to `fan_out` consecutive hex digests.

    Leaves are sorted by `doc_id` within each `source`, and subroots by source, ascending with nulls first.
    Ties are broken by digest, and duplicate rows each get a leaf. Null and empty fields hash differently.
    Texts are never truncated, and columns outside `fields` are not hashed. Empty input produces a
    manifest with no nodes and no root.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children.")
    row_id = monotonically_increasing_id().alias("serial")
    hashed = materialize(
        documents.select(
            "source", "doc_id", leaf_digest(fields).alias("digest"), row_id
        )
    )
    source_sizes = materialize(hashed.groupBy("source").agg(count("*").alias("width")))
    source_count, max_width = source_sizes.agg(
        count("*"), zeroifnull(F.max("width"))
    ).first()
    sources = with_row_number(
        source_sizes, [], ["source"], "number", earlier=(F.sum, col("width"))
    )

    ordered = with_row_number(
        hashed, [], ["source", "doc_id", "digest", "serial"], "position"
    )
    leaves = join_details(ordered, sources, ["source"]).selectExpr(
        "(number - 1 AS tree, 0 AS level, position - zeroifnull(earlier) - 1 AS place) AS node",
        "width",
        "position - 1 AS first_leaf",
        "position - 1 AS last_leaf",
        "digest",
        "binary(NULL) AS children",
        "doc_id",
    )
    levels = [materialize(_with_parent_links(leaves, fan_out, source_count))]

    def append_parent_levels(
        children: DataFrame, width: int, tree_filter: Column
    ) -> None:
        while width > 1:
            children = materialize(
                _with_parent_links(
                    _build_parent_level(children.filter(tree_filter), fan_out),
                    fan_out,
                    source_count,
                )
            )
            levels.append(children)
            width = -(-width // fan_out)

    append_parent_levels(levels[0], max_width, col("parent.tree") != TOP_TREE)
    append_parent_levels(
        _union_levels(levels).withColumn("width", lit(source_count)),
        source_count,
        col("parent.tree") == TOP_TREE,
    )
    root = levels[-1].filter("parent IS NULL").agg(F.max(_to_hex("digest"))).first()[0]
    return Manifest(_union_levels(levels).drop("width"), root, tuple(fields))


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify documents against a manifest. Return one row per distinct document, with hex-encoded hashes:

    - `doc_id`, `copies`: the document's id and its number of occurrences in the input;
    - `leaf`, `subroot`, `root`: the hashes stored in the manifest for that id;
    - `proof`: the sibling hashes on the path from leaf to root, level by level and left to right;
    - `folded_root`: the root recomputed from the proof and the document's current content;
    - `verified`: whether the recomputed root matches the manifest's root.

    Ids are matched null-safely. If several leaves share an id, the first with a matching digest is used,
    falling back to the first with that id. Unknown ids fail verification, and all their hashes except `root`
    are null. Only the manifest's fields are hashed, without truncation. Empty input produces an empty result.
    """
    claims = materialize(_build_leaf_claims(documents, manifest))
    ancestors = _internal_nodes_by_lane(manifest)
    recomputed_roots = documents.sparkSession.sql(
        _VERIFY_PATH_SQL, claims=claims.filter("leaf IS NOT NULL"), ancestors=ancestors
    )

    # Only one claim per parent collects siblings. Reinsert its leaf so each sibling's proof can be derived from it.
    leaf_offset = col("slot") * DIGEST_BYTES + 1
    shared_path = F.max(overlay("siblings", "leaf", leaf_offset, lit(0))).over(
        _sibling_window()
    )
    root = lit(manifest.root).cast("string")
    return (
        claims.drop("siblings")
        .join(materialize(recomputed_roots).hint("merge"), "claim", "left")
        .withColumn("gathered", shared_path)
        .select(
            "doc_id",
            "copies",
            _to_hex("leaf").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            root.alias("root"),
            _to_hex(
                overlay("gathered", lit(b""), leaf_offset, lit(DIGEST_BYTES))
            ).alias("proof"),
            _to_hex("folded").alias("folded_root"),
            coalesce(_to_hex("folded") == root, lit(False)).alias("verified"),
        )
    )


def find_missing_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Return `doc_id` and `leaf` for each leaf with no null-safe id match in `documents`."""
    return anti_join(manifest.leaves(), documents, ["doc_id"]).select(
        "doc_id", _to_hex("digest").alias("leaf")
    )


def build_inclusion_proofs(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Return `doc_id` and an inclusion proof (`certificate`) for each leaf with a null-safe id match in `documents`.

    A document can be verified from its proof and the root alone, and the proof reveals only digests of other
    documents. A proof has one string per level: the hex-encoded siblings, with `PROOF_PLACEHOLDER`
    in place of the leaf or its ancestor. The proof for a single-leaf tree is empty.

    Only ids are read, and duplicates are ignored. Unknown ids produce no rows, and an id with several leaves
    produces one row per leaf. Empty input produces an empty result.
    """
    lane = expr(f"first_leaf DIV {LEAVES_PER_LANE} AS lane")
    leaves = materialize(
        semi_join(manifest.leaves(), documents, ["doc_id"]).select(
            "doc_id", lane, "parent", "slot"
        )
    )
    return materialize(
        documents.sparkSession.sql(
            _PROOF_PATH_SQL, leaves=leaves, ancestors=_internal_nodes_by_lane(manifest)
        )
    )


def verify_inclusion_proof(
    root: str, certificate: Column | str = "certificate", fields: Sequence[str] = FIELDS
) -> Column:
    """Return whether a row's fields (untruncated, nulls included) and proof hash to `root`. A null proof fails."""

    def hash_level(child_hash: Column, proof_step: Column) -> Column:
        # Require the placeholder, otherwise a proof could reproduce the root for any document.
        return when(
            proof_step.contains(PROOF_PLACEHOLDER),
            sha2(replace(proof_step, lit(PROOF_PLACEHOLDER), child_hash), 256),
        )

    return coalesce(
        aggregate(certificate, _to_hex(leaf_digest(fields)), hash_level) == root,
        lit(False),
    )


def _internal_nodes_by_lane(manifest: Manifest) -> DataFrame:
    """Return the internal nodes, replicated once per `lane` they span."""
    lanes = expr(
        f"explode(sequence(first_leaf DIV {LEAVES_PER_LANE}, last_leaf DIV {LEAVES_PER_LANE})) AS lane"
    )
    return manifest.nodes.filter("node.level > 0").select(
        "node", "parent", "slot", "children", lanes
    )


def _with_parent_links(nodes: DataFrame, fan_out: int, source_count: int) -> DataFrame:
    """Add `parent` and `slot` columns, using the `width` of each node's level. The root's parent is null."""
    link_sql = f"""CASE
        WHEN width > 1 THEN (node.tree AS tree, node.level + 1 AS level, node.place AS place)
        WHEN node.tree != {TOP_TREE} AND {source_count} > 1 THEN (bigint({TOP_TREE}) AS tree, 1 AS level, node.tree AS place)
    END"""
    return nodes.withColumn("link", expr(link_sql)).select(
        *nodes.columns,
        col("link")
        .withField("place", expr(f"link.place DIV {fan_out}"))
        .alias("parent"),
        expr(f"int(zeroifnull(link.place % {fan_out})) AS slot"),
    )


def _build_parent_level(children: DataFrame, fan_out: int) -> DataFrame:
    child_digests = sort_array(
        collect_list(struct("slot", _to_hex("digest").alias("text")))
    )["text"]
    parents = children.groupBy(col("parent").alias("node")).agg(
        expr(f"(max(width) + {fan_out - 1}) DIV {fan_out} AS width"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
        array_join(child_digests, "").alias("children"),
    )
    return parents.withColumns(
        {"digest": unhex(sha2("children", 256)), "children": unhex("children")}
    )


def _build_leaf_claims(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Match each distinct document to the leaf to verify it against, and assign a unique `claim` id.

    Leaves with the same parent share all higher-level siblings, which make up most of the recursive query's data.
    Only one claim per parent collects them: its `siblings` starts empty, while the others' stay null.
    """
    digest_counts = documents.groupBy(
        "doc_id", leaf_digest(manifest.fields).alias("claimed")
    ).count()
    leaf_entry = struct(
        "first_leaf", "node.tree", "parent", "slot", col("digest").alias("leaf")
    )
    first_by_digest = (
        manifest.leaves()
        .groupBy("doc_id", col("digest").alias("claimed"))
        .agg(F.min(leaf_entry).alias("equal"))
    )
    first_by_id = (
        manifest.leaves().groupBy("doc_id").agg(F.min(leaf_entry).alias("first"))
    )
    subroots = manifest.nodes.filter(
        f"node.tree != {TOP_TREE} AND NOT node.tree <=> parent.tree"
    )

    matched = join_details(
        join_details(digest_counts, first_by_digest, ["doc_id", "claimed"], "left"),
        first_by_id,
        ["doc_id"],
        "left",
    )
    resolved = matched.withColumn("entry", coalesce("equal", "first")).select(
        "doc_id", "count", "claimed", "entry.*"
    )
    collects_siblings = (
        row_number().over(_sibling_window().orderBy("slot", "claimed")) == 1
    )
    return join_details(
        resolved,
        subroots.selectExpr("node.tree", "digest AS subroot"),
        ["tree"],
        "left",
    ).select(
        monotonically_increasing_id().alias("claim"),
        expr(f"first_leaf DIV {LEAVES_PER_LANE} AS lane"),
        when(collects_siblings, lit(b"")).alias("siblings"),
        col("count").alias("copies"),
        *["doc_id", "claimed", "parent", "slot", "leaf", "subroot"],
    )


def _sibling_window() -> WindowSpec:
    """Return a window that partitions claims by parent, or by their own digest if the parent is null."""
    return Window.partitionBy("parent", when(isnull("parent"), col("claimed")))


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))
