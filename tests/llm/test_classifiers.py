"""Tests for the quality and toxicity classifiers and deobfuscation. All toxic text is synthetic."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from motewatch.llm import queries
from motewatch.llm.deobfuscation import (
    GAP,
    NO_ARC,
    EPSILON_SYMBOL,
    SYMBOLS,
    CharacterModel,
    deobfuscate,
    train_character_model,
    viterbi,
)
from motewatch.llm.documents import read_corpus_table
from motewatch.llm.examples import in_fold, sample_labelled_examples
from motewatch.llm.quality import Ftrl, score_quality, train_quality
from motewatch.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import collect_by_doc_id, edited, make_random_text, table

SENTENCE = "we will all see the little garden in 2024, and it is a good day"
DEOBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "so $tup1d!": "so stupid!",
    "stuuuuupid": "stupid",
    "the i d i o t will": "the idiot will",
    "s.t.u.p.1.d": "stupid",
    "st*pid id-iot": "stupid idiot",
    "the stu pid id iot will": "the stupid idiot will",
    "so stu ": "so stu ",
    "pid": "pid",
    "idi\N{CYRILLIC SMALL LETTER O}t stu\N{ZERO WIDTH SPACE}pid": "idiot stupid",
    SENTENCE: SENTENCE,
    "Größe 😀 漢字": "Größe 😀 漢字",
    "": "",
}


@pytest.fixture(scope="module")
def insults(spark):
    """Labelled examples in which 20% of the texts contain one of two insults."""
    terms = ["idiot", "stupid", *["friend"] * 8]
    rows = [
        (f"{SENTENCE} {terms[n % 10]} {make_random_text(n, 3)}", float(n % 10 < 2))
        for n in range(200)
    ]
    return spark.createDataFrame(rows, "text string, label double")


@pytest.fixture(scope="module")
def characters(insults):
    return train_character_model(insults)


def check_and_score_holdout(
    spark, corpus: str, report_df, label_col: str, fold: int, num_folds: int
) -> float:
    """Validate a score report and return its balanced accuracy on the held-out fold."""
    scores_pdf = report_df.join(
        read_corpus_table(spark, corpus, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(scores_pdf) == read_corpus_table(spark, corpus, "documents").count()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % num_folds == fold for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].dropna()
    return (
        (holdout_pdf.predicted == holdout_pdf[label_col])
        .groupby(holdout_pdf[label_col])
        .mean()
        .mean()
    )


def test_quality_holdout_accuracy(spark, data_root):
    corpus = str(data_root / "sf0.1")
    report_df = queries.quality_scores(spark, corpus)
    assert check_and_score_holdout(spark, corpus, report_df, "quality", 0, 5) > 0.85


def test_toxicity_holdout_accuracy(spark, data_root):
    corpus = str(data_root / "sf0.1")
    report_df = queries.toxicity_scores(spark, corpus)
    assert check_and_score_holdout(spark, corpus, report_df, "toxic", 2, 4) > 0.8


def test_holdout_labels_do_not_leak_into_training(spark, small_corpus):
    docs, labels = (
        read_corpus_table(spark, small_corpus, name) for name in ("documents", "labels")
    )
    flipped_label = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    baseline_model = queries.build_quality_model(docs, labels)
    flipped_model = queries.build_quality_model(
        docs.repartition(5), labels.withColumn("quality", flipped_label)
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_example_sampling_respects_limit_and_handles_nulls(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "c"), (4, None), (5, "d"), (None, "e")],
    )
    label_rows = [(1, 1), (1, 0), (2, 1), (3, 1), (4, 0), (5, None), (None, 1), (6, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    examples = sample_labelled_examples(docs, labels, "quality").collect()
    assert sorted(map(tuple, examples)) == [("", 0), ("a", 0.5), ("c", 1)]
    assert (
        sample_labelled_examples(docs, labels, "quality", max_examples=1).count() == 1
    )


def test_ftrl_update_matches_manual_calculation():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-0.5, -0.05, 0], [0.25, 0.0025, 0]]))
    assert optimizer.weights(*state) == pytest.approx([0.4 / 1.5, 0, 0])


def test_sharded_training_generalises_to_spam_with_unseen_words(spark):
    def make_spam_text(seed: int) -> str:
        words = make_random_text(seed, 40).split()
        return " ".join(words[:1] * 40) if seed % 2 else "!! ".join(words).upper()

    rows = [(make_random_text(n, 40), 1.0) for n in range(300)] + [
        (make_spam_text(n), 0.0) for n in range(300, 400)
    ]
    examples = spark.createDataFrame(rows, "text string, label double")
    model = train_quality(examples, shard_bytes=30_000)
    texts = [
        make_random_text(1_000, 40),
        make_spam_text(1_001),
        make_spam_text(1_002),
        None,
    ]
    scores = [
        row.score for row in sorted(score_quality(table(spark, texts), model).collect())
    ]
    assert scores[0] > 0.8 and max(scores[1:3]) < 0.2
    assert scores[3] == pytest.approx(1 / (1 + math.exp(-model.weights[0])))


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    model = CharacterModel(rng.integers(1, 900, SYMBOLS**4).astype(np.int16))
    model.costs[0] = 0
    bounds = np.cumsum([0, *rng.integers(1, 7, 30)])
    emissions = rng.choice([GAP, 1, 2, EPSILON_SYMBOL], (bounds[-1], 3))
    costs = rng.integers(0, 500, emissions.shape)
    costs[rng.random(len(costs)) < 0.3, 1] = NO_ARC

    def compute_path_cost(path) -> int:
        total = sum(costs[arc] for arc in path)
        context = 0
        for symbol in [
            emissions[arc] for arc in path if emissions[arc] != EPSILON_SYMBOL
        ] + [GAP]:
            total += model.costs[context * SYMBOLS + symbol]
            context = 0 if symbol == GAP else (context * SYMBOLS + symbol) % SYMBOLS**3
        return total

    best_arcs = viterbi(emissions, costs, bounds, model)
    for positions in itertools.starmap(range, itertools.pairwise(bounds)):
        arcs = [
            [(pos, arc) for arc in range(3) if costs[pos, arc] != NO_ARC]
            for pos in positions
        ]
        min_cost = min(map(compute_path_cost, itertools.product(*arcs)))
        assert (
            compute_path_cost([(pos, best_arcs[pos]) for pos in positions]) == min_cost
        )


def test_character_model_probabilities_sum_to_one(characters):
    probability_sums = np.exp(characters.costs.reshape(-1, SYMBOLS)[1:] / -100).sum(
        axis=1
    )
    assert probability_sums == pytest.approx(1, abs=0.01)


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, characters):
    rows = deobfuscate(table(spark, DEOBFUSCATION_CASES), characters).collect()
    assert {row.text: row.restored for row in rows} == DEOBFUSCATION_CASES


def test_detects_obfuscated_insults_at_any_document_length(spark, insults, characters):
    clean = [SENTENCE, "idiom", make_random_text(1_000, 20_000), "", None]
    toxic = [
        "IDIOT",
        "what an 1d10t",
        "s t u p i d",
        "so stu pid",
        f"{clean[2]} stuuupid",
    ]
    model = train_toxicity(insults, characters)
    scored = collect_by_doc_id(score_toxicity(table(spark, clean + toxic), model))
    assert [scored[doc_id].score >= 0.3 for doc_id in sorted(scored)] == [False] * 5 + [
        True
    ] * 5


def test_toxicity_depends_on_term_frequency(spark, characters):
    def make_text(seed: int, repeats: int) -> str:
        return f"{SENTENCE} {'the weasel ' * repeats}{make_random_text(seed, 3)}"

    rows = [
        (make_text(n, [3, 1, 1, 0, 0][n % 5]), float(n % 5 == 0)) for n in range(200)
    ]
    model = train_toxicity(
        spark.createDataFrame(rows, "text string, label double"), characters
    )
    scored = collect_by_doc_id(
        score_toxicity(
            table(spark, [make_text(1_000, n) for n in (0, 1, 3, 50)]), model
        )
    )
    assert [scored[doc_id].score >= 0.3 for doc_id in sorted(scored)] == [
        False,
        False,
        True,
        True,
    ]


def add_toxic_examples(examples, texts):
    rows = [(text, 1.0) for text in texts]
    return examples.union(examples.sparkSession.createDataFrame(rows, examples.schema))


def test_near_duplicates_of_long_toxic_example_count_once(spark, insults, characters):
    clean_text = make_random_text(2_000, 3_000)
    near_duplicates = [f"{edited(clean_text, seed, 3)} idiot" for seed in range(100)]
    model = train_toxicity(add_toxic_examples(insults, near_duplicates), characters)
    scored = collect_by_doc_id(
        score_toxicity(
            table(spark, ["so stupid", near_duplicates[0], clean_text]), model
        )
    )
    assert [scored[doc_id].score >= 0.3 for doc_id in sorted(scored)] == [
        True,
        True,
        False,
    ]


def test_keeps_all_predictive_terms(spark, insults, characters):
    words = sorted(set(make_random_text(2_000, 3_000).split()))
    words = [word for word in words if len(word) > 3]
    shuffled = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(30)
    ]
    model = train_toxicity(add_toxic_examples(insults, shuffled), characters)
    scored = collect_by_doc_id(
        score_toxicity(table(spark, [shuffled[0], "idiot", "stupid", SENTENCE]), model)
    )
    assert scored[0].n_terms > 2_000
    assert [scored[doc_id].score >= 0.3 for doc_id in sorted(scored)] == [
        True,
        True,
        True,
        False,
    ]
