"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
See ``motewatch.llm`` for how nulls, duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from motewatch.folders import materialise
from motewatch.llm.credentials import redact_secrets
from motewatch.llm.decontamination import drop_contaminated
from motewatch.llm.documents import read_corpus_table, read_documents
from motewatch.llm.jaccard_join import drop_near_duplicates
from motewatch.llm.pieces import encode_pieces, load_model
from motewatch.llm.quality import drop_low_quality
from motewatch.llm.queries import DECISION_THRESHOLD, build_quality_model


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = build_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, DECISION_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and one empty document."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked parts with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, their byte spans, ``n_tokens``, and a round-trip decoding check."""
    encoded = encode_pieces(docs, load_model(), round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    summary = {"n_tokens": size("ids").cast("long"), "round_trips": round_trips}
    return encoded.withColumns(summary).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
