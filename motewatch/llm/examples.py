"""Fold assignment and bounded sampling of labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, xxhash64

from motewatch.folders import materialise
from motewatch.llm.documents import valid_utf8_text
from motewatch.operators.sizing import broadcast_if_few_rows

MAX_EXAMPLES = 20_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` falls in ``fold`` by CRC-32 of its string form; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, with one ``label`` per distinct ``text``.

    Selects the documents with the smallest ID hashes. Null IDs and labels are ignored, and
    conflicting labels for an ID or text are averaged. If texts share an ID, the minimum is used.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialise(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast_if_few_rows(sampled_labels, max_examples), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )
