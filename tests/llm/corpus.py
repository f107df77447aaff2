"""Small test corpora. All texts, addresses and numbers are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "row key data ids score spans shard slot weight group fingerprint words copies block size start".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of nonsense words, deterministic for a given seed."""
    syllables = "ka lo mi ren tu sa vé dor pi ño ber al is ung the".split()
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, non-Latin scripts, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (None, None),
        (None, generate_text(901, 40)),
        (9004, "x"),
        (9005, "Ünï 漢字 😀 İ \x00 end of text"),
        (9006, generate_text(902, 60)),
        (9006, generate_text(902, 60)),
        (9006, generate_text(903, 30)),
        (9007, generate_text(904, 40_000)),
        (-5, "Two  words"),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(rows, schema).coalesce(partitions)
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
            if name not in df.columns
        }
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
