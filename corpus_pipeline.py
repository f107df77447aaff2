"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove repeated passages, mask PII and pack
the texts. Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and all
but the last preserve the input columns, whatever their names. Every stage accepts an empty
DataFrame. See the operators' docstrings for edge case handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from registerflow.llm import pii, queries, repeats, simhash, toxicity
from registerflow.llm.expressions import pack_row, unpack_row
from registerflow.sources.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in `sf_dir`. Keep all rows if there are no labels.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash group. Duplicate rows and texts with no words are also deduplicated."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents left empty as a result.

    Texts that were already null or empty are kept unchanged.
    """
    deduped_df = repeats.remove_repeated_substrings(pack_row(docs, text=col("text")))
    return _replace_text(
        deduped_df.filter("size(removed_spans) = 0 OR kept_text != ''"),
        col("kept_text"),
        "removed_spans",
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, and generalise or remove terms that disclose it. No rows are dropped, and null text stays null."""
    return _replace_text(
        pii.sanitise(pack_row(docs, text=col("text"))),
        col("sanitised_text"),
        "pii_spans",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and return its packed chunks with their ids and positions."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _replace_text(packed_df: DataFrame, new_text: Column, spans_col: str) -> DataFrame:
    """Unpack the documents, updating `text` and `n_chars` in rows where `spans_col` is non-empty."""
    row_schema = packed_df.schema["row"].dataType
    replacements = {
        name: value
        for name, value in {"text": new_text, "n_chars": length(new_text)}.items()
        if name in row_schema.names
    }
    updated_cols = {
        name: when(
            size(spans_col) > 0, value.cast(row_schema[name].dataType)
        ).otherwise(col("row")[name])
        for name, value in replacements.items()
    }
    return unpack_row(packed_df, **updated_cols)
