"""Tests for every operator and pipeline stage on edge cases, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, length, lit

import corpus_pipeline
from motewatch.llm.chunk_dedup import remove_repeated_chunks
from motewatch.llm.credentials import REDACTED, find_secrets
from motewatch.llm.decontamination import remove_contaminated_spans
from motewatch.llm.deobfuscation import train_character_model
from motewatch.llm.fingerprints import fingerprint_documents
from motewatch.llm.jaccard_join import jaccard_join
from motewatch.llm.long_matches import remove_long_matches
from motewatch.llm.pieces import encode_pieces, load_model
from motewatch.llm.quality import score_quality, train_quality
from motewatch.llm.token_counts import count_tokens_by_section
from motewatch.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import edited, make_random_text, table

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, make_random_text(3, 50)),
    (3, make_random_text(3, 50)),
    (3, make_random_text(4, 50)),
]
EDGE_CASE_ROWS += [(None, None), (None, make_random_text(5, 50)), (-(2**63), " \n\x00")]
EDGE_CASE_ROWS += [(2**63 - 1, make_random_text(6, 80_000))]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "start",
    "end",
    "bytes",
    "label",
    "member",
    "turn",
    "marks",
    "a.b c",
]


def examples(docs):
    label = (length("text") % 2).cast("double")
    return docs.select(coalesce("text", lit("")).alias("text")).withColumn(
        "label", label
    )


def toxicity(docs):
    return score_toxicity(
        docs, train_toxicity(examples(docs), train_character_model(docs))
    )


def contamination(docs):
    return remove_contaminated_spans(
        docs, docs.select(col("doc_id").alias("item_id"), "text")
    )


# Each operator, paired with one of its output columns.
OPERATORS = {
    "pieces": (lambda docs: encode_pieces(docs, load_model()), "ids"),
    "chunks": (remove_repeated_chunks, "kept"),
    "quality": (
        lambda docs: score_quality(docs, train_quality(examples(docs))),
        "score",
    ),
    "jaccard": (jaccard_join, "n_links"),
    "secrets": (find_secrets, "secrets"),
    "toxicity": (toxicity, "score"),
    "contamination": (contamination, "spans"),
    "fingerprints": (fingerprint_documents, "signature"),
    "long_matches": (remove_long_matches, "spans"),
    "token_counts": (
        lambda docs: count_tokens_by_section(docs, load_model()),
        "sections",
    ),
}


def make_edge_case_documents(spark):
    return table(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_edge_case_row(spark, name):
    operator, output_col = OPERATORS[name]
    rows = operator(
        make_edge_case_documents(spark).withColumn(output_col, lit("stale"))
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert all(row[output_col] not in (None, "stale") for row in rows)
    for equivalent_texts in ((None, ""), (make_random_text(3, 50),)):
        assert (
            len({repr(row[output_col]) for row in rows if row.text in equivalent_texts})
            == 1
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    operator, output_col = OPERATORS[name]
    assert operator(table(spark, [])).select("doc_id", output_col).collect() == []


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Path to a corpus with one test case per pipeline stage. The secret in it is fake."""
    corpus_dir = tmp_path_factory.mktemp("planted")
    clean_texts = [make_random_text(seed, 100) for seed in range(100, 160)]
    spam_texts = [" ".join([word] * 80) for word in make_random_text(0, 20).split()]
    benchmark_text = make_random_text(1, 20)
    cases = [
        clean_texts[0],
        edited(clean_texts[1], 0, 1),
        f"{make_random_text(2, 80)} {benchmark_text}",
        "spam " * 80,
    ]
    cases.append(f"{make_random_text(7, 80)} token=abcd1234efgh")
    labels = [
        (doc_id, int(doc_id < len(clean_texts)))
        for doc_id in range(len(clean_texts + spam_texts))
    ]
    tables = {
        "documents": table(spark, clean_texts + spam_texts + cases).withColumn(
            "n_chars", length("text")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, planted):
    rows = sorted(corpus_pipeline.run(spark, planted).collect())
    clean_texts = [make_random_text(seed, 100) for seed in range(100, 160)]
    assert [row.text for row in rows] == [
        *clean_texts,
        f"{make_random_text(7, 80)} {REDACTED}",
    ]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, planted)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert name == "tokens" or result_df.dtypes == docs.dtypes
    # Deduplication drops three rows: two of the three null or empty texts, and the repeated row.
    assert len(result_df.collect()) == len(EDGE_CASE_ROWS) - 3 * (
        name == "near_duplicates"
    )
    assert stage(spark, docs.limit(0), planted).collect() == []
