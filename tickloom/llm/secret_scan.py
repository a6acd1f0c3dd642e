"""Credential detection and redaction: a broad regex finds candidates, and a random forest filters out false positives.

Scanning uses only built-in expressions over each row's candidate array, so it runs in the JVM without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickloom.functions.arrays import bind, evaluate_fields_once
from tickloom.llm.documents import (
    bounded_sample,
    clean_text,
    original_column,
    restore_columns,
    wrap_documents,
)
from tickloom.llm.forest import Forest, train_forest
from tickloom.llm.secret_features import SECRET_WORDS, extract_features
from tickloom.storage.workspace import materialize

MAX_EXAMPLES = 100_000
THRESHOLD = 0.5
MASK = "[REDACTED]"
CONTEXT_CHARS = 40

_WHITESPACE = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
_KEY_LABEL = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?[- ]----"
# Without an END line, a key extends over any following header fields and base64, with literal or escaped newlines.
_KEY_LINE = r"""[\w-]++: [^\n\\]*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=[ \t.]*+(?:\z|[\r\n"'\\]))"""
_KEY_BODY = (
    rf"(?:[^-]|-(?!---))*+----[- ]END {_KEY_LABEL}|(?:(?:\s|\\[nr])++(?:{_KEY_LINE}))*+"
)
_PRIVATE_KEY_BLOCK = rf"----[- ]BEGIN {_KEY_LABEL}(?:{_KEY_BODY})"
_URL_PASSWORD = r"""(?<=:)[^\s:/@"']{4,}+(?=@\w)"""
_ASSIGNED_VALUE = r"""(?<=[:=] ?["']?)(?!//|=)(?:[^\s"'`,;<>()&]|&(?!\w{1,40}=)){8,}+"""
_SECRET_NAME = (
    rf"""(?i:(?:{SECRET_WORDS})["']?{_WHITESPACE}(?:[:=]|[ \t]is[ \t:])){_WHITESPACE}"""
)
# A quoted string after a secret keyword. The cheap first lookbehind rejects most words before the second runs.
_QUOTED_VALUE = (
    rf"""(?<=(["'`]))(?<={_SECRET_NAME}["'`])(?:\\.|(?!\1)[^\\\n])++(?=\1)"""
)
# A value of any length after a secret keyword.
_NAMED_VALUE = (
    r"""(?<=[:="'`]|[:=sS \t][ \t])"""
    rf"""(?<={_SECRET_NAME}["'`]?)"""
    rf"(?!//|=|[\w.+-]*(?:://|(?i:{SECRET_WORDS})[:=]))"
    r"""(?:[^\s"'`,;<>()&.]|\.(?=\S)|&(?!\w{1,40}=))++"""
)
_LONG_TOKEN = (
    r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++"
    r"""(?:\.[\w-]{8,}+){0,2}(?:={1,2}+(?![\w"']))?"""
)
_CANDIDATE_ALTERNATIVES = (
    _URL_PASSWORD,
    _PRIVATE_KEY_BLOCK,
    _QUOTED_VALUE,
    _ASSIGNED_VALUE,
    _NAMED_VALUE,
    _LONG_TOKEN,
)
# Candidates never start inside a token, so the lookbehind rejects most positions cheaply.
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def train_secret_model(
    findings: DataFrame, dictionary: Sequence[str], max_examples: int = MAX_EXAMPLES
) -> SecretModel:
    """Train on at most ``max_examples`` findings of (value, before, after, path), labelled by boolean ``is_secret``.

    Findings without a value or a label are ignored. The remaining findings must include both classes.
    """
    text_columns = ("value", "before", "after", "path")
    labelled = findings.select(
        col("is_secret").alias("label"),
        *(clean_text(name).alias(name) for name in text_columns),
    )
    valid_findings = materialize(labelled, "findings").filter(
        "label IS NOT NULL AND value != ''"
    )
    features = extract_features(
        col("value"),
        _trailing_context(col("before")),
        _leading_context(col("after")),
        col("path"),
        dictionary,
    )
    examples = bounded_sample(valid_findings, max_examples).select(
        "label", features.alias("features")
    )
    return SecretModel(train_forest(examples), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask``, and add ``n_candidates``, ``n_secrets`` and ``secrets``.

    ``secrets`` lists (start, end, score) for the candidates that score at least ``threshold``, as
    [start, end) character offsets into the original text. ``path`` optionally names the column with each
    document's source path; null is treated as unknown. Rows are scanned independently and none are dropped.
    Texts without secrets, including nulls, are unchanged.
    """
    replacements = transform(
        "candidates",
        lambda candidate: when(candidate.score >= threshold, mask).otherwise(
            candidate.value
        ),
    )
    redacted = concat_ws(
        "", zip_with("gaps", replacements, lambda gap, value: concat_ws("", gap, value))
    )
    spans = transform(
        "candidates", lambda candidate: candidate.dropFields("value", "before", "after")
    )
    scored_docs = _score_candidates(docs, model, path)
    scored_docs = scored_docs.withColumn(
        "secrets", F.filter(spans, lambda span: span.score >= threshold)
    )
    return restore_columns(
        scored_docs,
        text=when(size("secrets") > 0, redacted).otherwise(original_column("text")),
        n_candidates=size("found"),
        n_secrets=size("secrets"),
        secrets=col("secrets"),
    )


def extract_findings_for_review(
    docs: DataFrame, model: SecretModel, path: str | None = None
) -> DataFrame:
    """Return one unredacted row per candidate. Once manually labelled with ``is_secret``, they can train a new model."""
    scored_docs = _score_candidates(docs, model, path)
    return scored_docs.select(
        original_column("doc_id").alias("doc_id"), "path", inline("candidates")
    )


def _score_candidates(
    docs: DataFrame, model: SecretModel, path: str | None
) -> DataFrame:
    """Add each text's ``candidates`` with their context, span and score, and the ``gaps`` around them."""

    def featurize(candidate: Column) -> Column:
        return extract_features(
            candidate.value,
            candidate.before,
            candidate.after,
            col("path"),
            model.dictionary,
        )

    matches = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    scored_candidates = zip_with(
        "found",
        model.forest.scores("features"),
        lambda candidate, score: candidate.withField("score", score),
    )
    return (
        wrap_documents(docs)
        .withColumn(
            "path",
            clean_text(original_column(path).cast("string")) if path else lit(""),
        )
        .select("*", evaluate_fields_once(bind(matches, _split_at_candidates)))
        .withColumn("features", transform("found", featurize))
        .withColumn("candidates", scored_candidates)
    )


def _split_at_candidates(values: Column) -> Column:
    """Split ``text`` into a struct of ``found`` (the ``values`` with context and span) and the ``gaps`` around them."""

    def build_result(gaps: Column, end_offsets: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            # A long name before the value is itself a candidate, so the context includes adjacent candidates.
            return struct(
                value.alias("value"),
                _trailing_context(
                    concat_ws("", get(gaps, i - 1), get(values, i - 1), gaps[i])
                ).alias("before"),
                _leading_context(concat_ws("", gaps[i + 1], get(values, i + 1))).alias(
                    "after"
                ),
                (end_offsets[i] - length(value)).alias("start"),
                end_offsets[i].alias("end"),
            )

        return struct(
            gaps.alias("gaps"), transform(values, build_candidate).alias("found")
        )

    def locate_candidates(gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return bind(
            bind(segment_lengths, _cumulative_sums),
            lambda end_offsets: build_result(gaps, end_offsets),
        )

    return bind(
        when(size(values) > 0, split("text", CANDIDATE_PATTERN)), locate_candidates
    )


def _leading_context(text: Column) -> Column:
    return substring(text, 1, CONTEXT_CHARS)


def _trailing_context(text: Column) -> Column:
    return substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _cumulative_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since a fold would copy its growing result at every step."""

    def add_stride(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(exponents, numbers, add_stride)
