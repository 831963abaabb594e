"""Ready-to-run reports over a corpus directory with ``documents``, ``labels`` and ``benchmark``.

Each takes a SparkSession and that directory, and applies one operator to every document in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    posexplode,
    sha2,
    size,
    transform,
    xxhash64,
)

from motewatch.llm.chunk_dedup import remove_repeated_chunks
from motewatch.llm.credentials import STRONG_PATTERNS, find_secrets
from motewatch.llm.decontamination import find_contamination
from motewatch.llm.deobfuscation import train_character_model
from motewatch.llm.documents import read_corpus_table, read_documents
from motewatch.llm.examples import in_fold, sample_labelled_examples
from motewatch.llm.jaccard_join import jaccard_join
from motewatch.llm.long_matches import remove_long_matches
from motewatch.llm.pieces import encode_pieces, load_model
from motewatch.llm.quality import QualityModel, score_quality, train_quality
from motewatch.llm.token_counts import count_tokens_by_section
from motewatch.llm.toxicity import score_toxicity, train_toxicity

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

# The fold held out for evaluation, and the number of folds.
QUALITY_HELD_OUT = (0, 5)
TOXICITY_HELD_OUT = (2, 4)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its ids, decoded text and spans."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), load_model(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("starts", "ends").alias("spans_hash"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate runs of content-defined chunks removed."""
    deduplicated = remove_repeated_chunks(read_documents(spark, data_dir))
    return deduplicated.select(
        *_removal_summary_columns(), col("kept").alias("kept_text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, build_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(*_prediction_columns(*QUALITY_HELD_OUT))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    joined = jaccard_join(read_documents(spark, data_dir))
    return joined.select("doc_id", "class_id", "n_links", "class_size")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all spans, including linked ones."""

    def count_secrets(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda s: s["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    strong_findings = F.filter("secrets", lambda s: ~s["is_weak"])
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.name) for pattern in STRONG_PATTERNS),
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each deobfuscated document's toxicity, training without the held-out labels."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HELD_OUT)
    )
    model = train_toxicity(
        sample_labelled_examples(docs, labels, "toxic"), train_character_model(docs)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(*TOXICITY_HELD_OUT), "n_terms"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 100 bytes."""
    return remove_long_matches(read_documents(spark, data_dir)).select(
        *_removal_summary_columns()
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of every line, along with its document's total ``n_tokens``."""
    counts = count_tokens_by_section(read_documents(spark, data_dir), load_model())
    lines = counts.select(
        "doc_id", "n_tokens", posexplode("sections").alias("line", "section")
    )
    return lines.select("doc_id", "n_tokens", "line", "section.*")


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    train_labels = labels.filter(~in_fold(*QUALITY_HELD_OUT))
    return train_quality(sample_labelled_examples(docs, train_labels, "quality"))


def _prediction_columns(fold: int, n_folds: int) -> list[Column]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return [
        col("doc_id"),
        in_fold(fold, n_folds).alias("held_out"),
        col("score"),
        predicted,
    ]


def _removal_summary_columns() -> list[Column | str]:
    digest = sha2("kept", 256).alias("kept_sha256")
    return [
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        digest,
    ]


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
