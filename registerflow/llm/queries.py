"""Production queries that apply each corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    transform,
)

from registerflow.llm import (
    fill_in_middle,
    neighbours,
    packing,
    piece_codec,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
    warc,
)
from registerflow.llm.expressions import text_or_empty
from registerflow.llm.piece_lattice import PieceModel
from registerflow.sources.scratch import new_scratch_path

SHARD_COUNT = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
QUERY_STRIDE = 50
NUM_FOLDS = 5
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(num_folds: int = NUM_FOLDS, held_out_fold: int = 0) -> Column:
    """Return whether a row is in the fold excluded from training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def train_toxicity(documents: DataFrame, data_dir: str) -> toxicity.Model:
    """Train a toxicity classifier on `documents` using the labels in `data_dir`, excluding the held-out fold."""
    return toxicity.train(
        documents,
        read_corpus(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token `ids` and their checksum."""
    tokenizer_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    tokenizer = tokens.make_batch_tokenizer(
        documents.sparkSession, tokenizer_path, END_OF_DOCUMENT_ID
    )
    return packing.pack_sequences(documents, SEQUENCE_TOKENS, prepare=tokenizer).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    size = sharding.document_size().alias("size")
    metadata = read_corpus(spark, data_dir).select(
        "doc_id", *SHARD_DIMENSIONS, size, checksum
    )
    assignments = sharding.assign_shards(
        metadata, SHARD_DIMENSIONS, col("size"), shard_count=SHARD_COUNT
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    return repeats.remove_repeated_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "bigint(zeroifnull(octet_length(text)) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, a hash of the decoded text, and whether the text round-trips."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    documents = read_corpus(spark, data_dir).select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    decoded_hash = sha2(piece_codec.decode(col("ids"), model), 256)
    return (
        piece_codec.encode(documents, model)
        .withColumn("decoded_sha256", decoded_hash)
        .selectExpr(
            "doc_id",
            "ids",
            "bigint(size(ids)) AS n_tokens",
            "decoded_sha256",
            "decoded_sha256 = text_sha256 AS round_trip",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: addresses, card and phone numbers, and terms that would disclose them."""

    def filter_spans_by_kind(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans_by_kind, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.sanitise(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_PATTERNS
        ),
        sha2(format_spans(list(pii.ENTITY_PATTERNS)), 256).alias("base_sha256"),
        format_spans(pii.PII_KINDS).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out one fifth of the labels from training."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return toxicity.score(documents, train_toxicity(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    return simhash.find_near_duplicate_groups(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in shared scratch by default), then read back and describe each record."""
    archives = warc.write_archives(
        read_corpus(spark, data_dir, "pages"),
        archive_dir or new_scratch_path(spark, "warc"),
    )
    return warc.resolve_revisits(warc.read_archives(archives))


def infill_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    fim_samples = fill_in_middle.apply_fim(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    return fill_in_middle.invert_fim(fim_samples).select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        *(sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels from training."""
    documents = read_corpus(spark, data_dir)
    held_out = is_held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = quality.train(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return quality.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
