"""Small test corpora. All texts are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts with IDs counted from 0."""
    rows = [
        doc if isinstance(doc, tuple) else (index, doc)
        for index, doc in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def read_stored_texts(spark: SparkSession, folder) -> dict[int, str]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    return {row.doc_id: row.text for row in sorted(rows)}
