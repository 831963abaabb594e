"""Secret scanning that links the parts of a credential, using only built-in Spark SQL functions.

Three *strong* kinds are always reported. A username, host or short password is inconclusive on its
own, so these *weak* candidates are reported only if an interval join finds a counterpart: a secret
for an identifier or endpoint, and either of those for a secret. Parts are linked at any distance
within a *scope*, which ends at a blank line, a ``[section]`` header or a ``---`` line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from motewatch.folders import materialise
from motewatch.llm.documents import (
    document_key,
    let,
    updated_text_fields,
    valid_utf8_text,
    join_findings,
)
from motewatch.operators.sizing import broadcast_if_small

REDACTED = "[REDACTED]"

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    name: str
    role: str | None
    pattern: str


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_LOGIN = r"[^\s:/@]{1,64}"
_PASSWORD = r"[^\s/@]{1,128}"
_AT_URL_HOST = r"(?<=[/@])(?:(?<=://)(?![^\s/]{1,193}@)|(?<=@)(?<=://[^\s/]{1,193}@))"
# Exactly 40 Base64 characters, in mixed case.
_BARE_KEY = (
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
    r"(?=[^a-z]{0,39}[a-z])(?=.[^A-Z]{0,38}[A-Z]).{40}"
)

_ASSIGN = CredentialPattern(
    "assign",
    SECRET,
    rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}+)",
)
_ACCESS = CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}")
STRONG_PATTERNS = (_ASSIGN, _ACCESS, CredentialPattern("hex", SECRET, r"[0-9a-f]{32,}"))
WEAK_PATTERNS = (
    CredentialPattern(
        "key",
        SECRET,
        rf"(?i:pwd|passphrase|(?:access|secret|private)_?key){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{4,}}",
    ),
    CredentialPattern("bare_key", SECRET, _BARE_KEY),
    CredentialPattern(
        "url_password", SECRET, rf"(?<=:)(?<=://{_LOGIN}:){_PASSWORD}(?=@)"
    ),
    CredentialPattern("url_user", IDENTIFIER, rf"(?<=://){_LOGIN}(?=:{_PASSWORD}@)"),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i:user(_?name)?|login|(client|key|account)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]+",
    ),
    CredentialPattern("session_id", IDENTIFIER, r"ASIA[A-Z0-9]{12,}"),
    CredentialPattern("url_host", ENDPOINT, _AT_URL_HOST + _HOST),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?>{_HOST})(?!://)",
    ),
)
_SCOPE_END = CredentialPattern(
    "scope_end", None, r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\]|---)"
)

# Minimum value lengths for an assignment to count as a strong or a weak candidate.
_STRONG_VALUE_LENGTH = 8
_WEAK_VALUE_LENGTH = 4
_SHORT_ASSIGN = "short_value"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_weak: boolean>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start``, ``end`` and ``is_weak``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by pattern order.
    Matches of the same kind are leftmost and non-overlapping. Null and empty texts produce an empty
    array.
    """
    sorted_spans = array_sort(
        collect_list(struct("start", "rank", "end", "kind", "is_weak"))
    )
    fields = ("kind", "start", "end", "is_weak")
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[field].alias(field) for field in fields)),
    )
    findings = materialise(
        _select_findings(docs).groupBy("doc").agg(secrets.alias("secrets"))
    )
    empty_result = struct(array().cast(_SPANS_SCHEMA).alias("secrets"))
    return join_findings(
        docs,
        broadcast_if_small(findings),
        lambda doc_findings: coalesce(doc_findings, empty_result),
    )


def redact_secrets(docs: DataFrame, marker: str = REDACTED) -> DataFrame:
    """Replace ``find_secrets`` spans with ``marker``, merging overlapping or adjacent spans.

    Preserves all rows and updates the ``n_chars`` column if it exists.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "rank")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce("covered_to", lit(0)).alias("start"), col("start").alias("end")
    )
    follows_gap = col("covered_to").isNull() | (col("start") > col("covered_to"))
    findings = materialise(
        _select_findings(docs)
        .withColumn("covered_to", prev_max_end)
        .groupBy("doc")
        .agg(
            collect_list(when(follows_gap, gap)).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )

    def redact_text(doc_findings: Column) -> Column:
        trailing_span = struct(
            doc_findings["rest"].alias("start"), length(valid_utf8_text()).alias("end")
        )
        clean_segments = _extract_span_texts(
            valid_utf8_text(),
            array_append(array_sort(doc_findings["gaps"]), trailing_span),
        )
        text = when(doc_findings.isNull(), col("text")).otherwise(
            array_join(clean_segments, marker)
        )
        return updated_text_fields(docs, text)

    return join_findings(docs, broadcast_if_small(findings), redact_text)


def _select_findings(docs: DataFrame) -> DataFrame:
    """Return all strong candidates, plus weak candidates with a counterpart in the same scope."""
    candidates = materialise(_find_candidates(docs))

    # A counterpart must not overlap the candidate. Checking the earliest end and latest start is
    # enough to find one, so each candidate joins to at most one row regardless of scope size.
    role_groups = candidates.groupBy(
        "doc", "scope", (col("role") == SECRET).alias("is_secret")
    )
    counterpart_bounds = role_groups.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    weak_candidates = candidates.filter("is_weak").alias("weak")
    join_conditions = [
        *(col(f"weak.{key}") == col(f"other.{key}") for key in ("doc", "scope")),
        (col("role") != SECRET) == col("is_secret"),
        (col("first_end") <= col("start")) | (col("last_start") >= col("end")),
    ]
    confirmed = weak_candidates.join(
        counterpart_bounds.alias("other"), join_conditions, "left_semi"
    )
    return candidates.filter("not is_weak").unionByName(confirmed)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its ``role``, ``start``, ``end`` and ``scope``."""
    rules = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_END)
    # Skip texts with no secret or strong identifier, since they cannot produce findings.
    prefilter_regex = "|".join(
        rule.pattern for rule in rules if rule.role == SECRET or rule is _ACCESS
    )
    matches = concat(
        *(_find_matches(col("text"), rule, rank) for rank, rule in enumerate(rules))
    )

    # Spark does not return match offsets, so use a running sum of gap and match lengths.
    rule_window = Window.partitionBy("doc", "rank").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(rule_window).cast("int")
    scope = count_if(col("role").isNull()).over(
        Window.partitionBy("doc").orderBy("start")
    )
    is_short = coalesce(col("value_length") < _STRONG_VALUE_LENGTH, lit(False))
    return (
        docs.select(document_key().alias("doc"), valid_utf8_text().alias("text"))
        .select("doc", inline(when(col("text").rlike(prefilter_regex), matches)))
        .distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", scope)
        .filter(col("role").isNotNull())
        .filter(~is_short | (col("value_length") >= _WEAK_VALUE_LENGTH))
        .withColumn("kind", when(is_short, _SHORT_ASSIGN).otherwise(col("kind")))
        .withColumn("is_weak", is_short | (col("rank") >= len(STRONG_PATTERNS)))
        .select("doc", "scope", "rank", "kind", "role", "is_weak", "start", "end")
    )


def _find_matches(text: Column, rule: CredentialPattern, rank: int) -> Column:
    """Return a rule's matches in order, each with its ``length`` and ``gap`` from the previous."""

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        value = regexp_extract(match, rule.pattern, 2) if rule is _ASSIGN else lit(None)
        return struct(
            lit(rank).alias("rank"),
            lit(rule.name).alias("kind"),
            lit(rule.role).cast("string").alias("role"),
            index.alias("number"),
            length(gaps[index]).alias("gap"),
            length(match).alias("length"),
            length(value).alias("value_length"),
        )

    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return let(
        split(text, rule.pattern),
        lambda gaps: transform(
            matches, lambda match, index: build_match_struct(match, index, gaps)
        ),
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text, using fixed-width UTF-32 to avoid scanning for start offsets."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        span_bytes = utf32_bytes.substr(
            4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: transform(
            spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )
