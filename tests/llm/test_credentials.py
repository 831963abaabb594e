"""Tests for secret scanning. All credentials, users and hosts are fake."""

import hashlib
import random
import re

import pytest

from motewatch.llm import queries
from motewatch.llm.credentials import find_secrets, redact_secrets
from tests.llm.corpora import collect_by_doc_id, table

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUpKey/" * 4
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

LINKED_CREDENTIAL_CASES = {
    "user=ann host=db.example": [],
    "password=abcd": [],
    FAKE_SECRET_KEY: [],
    "user=ann password=abcd": ["user=ann", "password=abcd"],
    "user=ann password=abc": [],
    "user=ann\n\npassword=abcd": [],
    "user=ann\n[other]\npassword=abcd": [],
    f"user=ann{' ' * 200}password=abcd": ["user=ann", "password=abcd"],
    f"user=ann{' ' * 201}password=abcd": ["user=ann", "password=abcd"],
    f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
    ],
    f"{FAKE_ACCESS_KEY_ID} user=ann": [FAKE_ACCESS_KEY_ID],
    f"client_id={FAKE_SECRET_KEY}": [],
    f"client_id={FAKE_SECRET_KEY} user=ann": [FAKE_SECRET_KEY, "user=ann"],
    "host: db.example:5432, token='abcdefgh'": [
        "host: db.example:5432",
        "token='abcdefgh",
    ],
    "at pg://ann:s3cr@db.example/x": ["ann", "s3cr", "db.example"],
    "see https://www.example:8080/a and ann@mail.example": [],
}


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_secret_spans_report_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abcd",
    ]
    fragments += ["AKIA", "ABCDEF", "0123456789abcdef", "secret=", "é"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["", None, "token=abcdefgh " * 3_000]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    for doc_id, row in collect_by_doc_id(queries.secret_spans(spark, tmp_path)).items():
        spans = find_high_confidence_spans(texts[doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


@pytest.fixture(scope="module")
def reported(spark):
    rows = find_secrets(table(spark, LINKED_CREDENTIAL_CASES)).collect()
    return {
        row.text: [row.text[span.start : span.end] for span in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize("text", LINKED_CREDENTIAL_CASES)
def test_low_confidence_matches_require_counterpart_in_scope(reported, text):
    assert reported[text] == LINKED_CREDENTIAL_CASES[text]


def test_links_credential_parts_across_entire_scope(spark):
    def make_aws_profile(key_id: str, token: str, secret_key: str) -> str:
        return f"aws_access_{key_id}\naws_session_{token}\naws_secret_{secret_key}"

    parts = (
        f"key_id={FAKE_ACCESS_KEY_ID}",
        f"token={'madeUp' * 150}",
        f"access_key={FAKE_SECRET_KEY}",
    )
    filler = "# filler\n" * 5_000
    texts = [
        make_aws_profile(*parts),
        f"pwd=abcd\n{filler}user=ann",
        f"pwd=abcd\n{filler}\nuser=ann",
    ]
    docs = table(spark, texts)
    detected = collect_by_doc_id(find_secrets(docs))
    redacted = collect_by_doc_id(redact_secrets(docs, "*"))

    assert {*parts, FAKE_SECRET_KEY} <= {
        texts[0][span.start : span.end] for span in detected[0].secrets
    }
    assert [redacted[doc_id].text for doc_id in range(3)] == [
        make_aws_profile(*"***"),
        f"*\n{filler}*",
        texts[2],
    ]


def test_redaction_merges_overlapping_spans_and_updates_n_chars(spark):
    texts = [
        f"é token={'a1' * 20} and {FAKE_ACCESS_KEY_ID}\N{ZERO WIDTH NO-BREAK SPACE}😀",
        FAKE_ACCESS_KEY_ID,
        "ok",
        None,
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, 99) for doc_id, text in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    assert sorted(map(tuple, redact_secrets(docs, "#").collect())) == [
        (0, "é # and #\N{ZERO WIDTH NO-BREAK SPACE}😀", 11),
        (1, "#", 1),
        (2, "ok", 99),
        (3, None, 99),
    ]
