"""PII detection by bootstrapped contextual extraction, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and phone numbers that pass format validation are the
seeds. The words around a mention form its lexical patterns. Patterns and instances are scored
iteratively over the whole corpus (Agichtein and Gravano, 2000), and high-confidence patterns are
used to discover identifiers that match no known format.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.columns import temp_column_name, sanitized_text
from cartweave.llm.spans import (
    paged_substring,
    find_all,
    let,
    split_into_pages,
    max_end_before,
    replace_spans,
)
from cartweave.operators.joins import join_lookup
from cartweave.workspace import materialize

DISCOVERED_KIND = "identifier"

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, confidence: double>>"
_CONTEXT_CHARACTERS = 48
_MIN_EVIDENCE_LENGTH = 6

_DIGIT_GROUPS_REGEX = r"\+?\(?[0-9](?:[ ().-]{0,2}+[0-9])++(?![\p{L}\p{N}@_])"
# Distinguishes an identifier from a plain word: a digit, at sign, underscore or internal period.
_IDENTIFIER_HINT_REGEX = r"[0-9@_]|\.(?<=\p{L}\.)\p{L}"
# Candidate identifiers: digit groups, or a token of any length containing one of those hints.
_CANDIDATE_REGEX = (
    rf"(?<![\p{{L}}\p{{N}}_@.+/-])(?:{_DIGIT_GROUPS_REGEX}|(?=[\p{{L}}+/-]*+(?:\.*+[0-9@_]|\.\p{{L}}))"
    r"[@_]*+[\p{L}\p{N}](?:(?:_++|[@.+/-])?+[\p{L}\p{N}])*+[@_]*+)"
)
# Candidates used to score patterns, if long enough. The rest are too often ordinary text.
_EVIDENCE_REGEX = "^(?!_)[^0-9@_]*+[0-9@_]"
# Numbers, ordinals and abbreviations, which rarely refer to the same entity across contexts.
_AMBIGUOUS_REGEX = r"^(?:\+?\(?[0-9]|\p{L}(?:\.\p{L})++$)"
_OCTET_REGEX = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """A seed format: its regex, a substring that every match contains, and a match validator."""

    pattern: str
    marker: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear
# and prevent stack overflows on long runs of letters or digits.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda value: value.rlike(rf"^{_OCTET_REGEX}(?:\.{_OCTET_REGEX}){{3}}$"),
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", "", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for the iterative scoring of patterns and instances.

    A pattern's confidence is the mean score of its distinct instances, smoothed with ``prior``
    pseudo-instances of score 0. It is trusted at or above ``min_confidence``. A seed scores 1; any
    other instance scores ``decay`` times the probability that at least one of its trusted patterns
    is correct. Each of the ``iterations`` propagates scores one hop further from the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    prior: float = 2.0
    decay: float = 0.9


def find(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``pii_spans``, a sorted array with one ``(start, end, kind, confidence)`` per mention.

    Formats are matched independently, so seeds of different kinds may overlap. A discovered
    instance has the kind ``identifier`` wherever it occurs outside a seed. The confidence threshold
    is inclusive. Texts are never truncated; null and empty texts have no spans. Duplicate rows and
    passages add no evidence and get identical spans. Empty input returns an empty DataFrame.
    Other columns are preserved, including nulls; an existing ``pii_spans`` column is overwritten.

    Patterns are scored on seeds, and on tokens of six or more characters containing a digit, at
    sign or underscore. Trusted patterns then detect tokens of any length containing one of those or
    an internal period; a plain word is never an identifier. A short number or an abbreviation, such
    as ``3rd`` or ``e.g``, requires a two-word pattern and is flagged only in that context.
    """
    spans_col = temp_column_name()
    annotated_docs = _with_spans(docs, spans_col, settings)
    return annotated_docs.drop("pii_spans").withColumnRenamed(spans_col, "pii_spans")


def redact(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each span from :func:`find` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Everything else is unchanged, and a null text stays null.
    """
    spans_col = temp_column_name()
    redacted = replace_spans(
        sanitized_text(),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    text = F.when(F.size(spans_col) > 0, redacted).otherwise(
        F.col("text").cast("string")
    )
    return (
        _with_spans(docs, spans_col, settings).withColumn("text", text).drop(spans_col)
    )


def score_graph(
    edges: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted ``(pattern, confidence)`` and discovered ``(instance, score)`` rows.

    ``edges`` has one row per ``pattern`` and ``instance``, with a boolean ``seed`` column.
    """
    if settings.iterations < 1:
        raise ValueError("iterations must be at least 1")
    # Prune patterns with too few instances to reach the threshold, regardless of their scores.
    patterns = materialize(
        edges.groupBy("pattern")
        .agg(
            F.count_if("seed").alias("seeds"),
            (F.count("*") + settings.prior).alias("weight"),
        )
        .filter(
            F.col("weight") - settings.prior
            >= settings.min_confidence * F.col("weight")
        )
    )
    candidate_edges = materialize(
        join_lookup(edges.filter("NOT seed"), patterns, "pattern", "left_semi")
    )
    pattern_stats = patterns.withColumn("gained", F.lit(0))
    for _ in range(settings.iterations):
        confidence = (F.col("seeds") + F.coalesce("gained", F.lit(0))) / F.col("weight")
        trusted_patterns = pattern_stats.select(
            "pattern", confidence.alias("confidence")
        )
        trusted_patterns = trusted_patterns.filter(
            F.col("confidence") >= settings.min_confidence
        )
        scores = materialize(
            _score_instances(candidate_edges, trusted_patterns, settings)
        )
        score_sums = join_lookup(candidate_edges, scores, "instance").groupBy("pattern")
        score_sums = score_sums.agg(_deterministic_sum(F.col("score")).alias("gained"))
        pattern_stats = patterns.join(score_sums, "pattern", "left")
    return trusted_patterns, scores


def _score_instances(
    edges: DataFrame, trusted_patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return ``(instance, score)`` for each instance matched by a trusted pattern."""
    error_prob = F.exp(
        _deterministic_sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-12))))
    )
    by_instance = join_lookup(edges, trusted_patterns, "pattern").groupBy("instance")
    return by_instance.agg((settings.decay * (1 - error_prob)).alias("score"))


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(18, 12)")).cast("double")


def _with_spans(
    docs: DataFrame, spans_col: str, settings: BootstrapSettings
) -> DataFrame:
    """Add PII spans as ``spans_col``. Only texts that may contain PII are searched and shuffled."""
    may_contain_pii = sanitized_text().rlike(_IDENTIFIER_HINT_REGEX)
    digest = F.unhex(F.sha2(sanitized_text(), 256))
    texts = docs.filter(may_contain_pii).select(
        digest.alias("digest"), sanitized_text().alias("text")
    )
    mentions = materialize(
        texts.select("digest", F.inline_outer(_extract_mentions(F.col("text"))))
    )
    mentions = mentions.filter("kind IS NOT NULL")
    is_seed = F.col("kind") != DISCOVERED_KIND
    edges = mentions.withColumn("pattern", F.explode("patterns"))
    edges = edges.groupBy("pattern", "instance")
    edges = materialize(
        edges.agg(F.max(is_seed).alias("seed"), F.max("counts").alias("counts"))
    )
    trusted_patterns, scores = score_graph(edges.filter("counts"), settings)
    scores = materialize(
        scores.union(
            _score_instances(edges.filter("NOT counts"), trusted_patterns, settings)
        )
    )

    seeds = mentions.filter(is_seed).withColumn("score", F.lit(1.0))
    pii_mentions = seeds.unionByName(
        join_lookup(mentions.filter(~is_seed), scores, "instance")
    )
    span = F.struct("start", "end", "kind", F.col("score").alias("confidence"))
    join_key = temp_column_name()
    spans = pii_mentions.groupBy(F.col("digest").alias(join_key)).agg(
        F.collect_set(span).alias(spans_col)
    )
    annotated_docs = join_lookup(
        docs.filter(may_contain_pii).withColumn(join_key, digest),
        spans,
        join_key,
        "left",
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    annotated_docs = annotated_docs.drop(join_key).withColumn(
        spans_col, F.coalesce(F.sort_array(spans_col), empty_spans)
    )
    return annotated_docs.union(
        docs.filter(~may_contain_pii).withColumn(spans_col, empty_spans)
    )


def _extract_mentions(text: Column) -> Column:
    """Extract seeds, and candidates that overlap no seed, each with its context patterns."""
    matches = [
        F.when(
            text.contains(fmt.marker),
            _find_valid_matches(text, kind, fmt.pattern, fmt.is_valid),
        ).otherwise(F.array())
        for kind, fmt in PII_FORMATS.items()
    ]
    matches.append(
        _find_valid_matches(
            text,
            DISCOVERED_KIND,
            _CANDIDATE_REGEX,
            lambda value: value.rlike(_IDENTIFIER_HINT_REGEX),
        )
    )
    spans = let(F.sort_array(F.concat(*matches)), _drop_overlapping_candidates)
    return let(
        split_into_pages(text),
        lambda pages: F.transform(spans, lambda s: _with_context_patterns(pages, s)),
    )


def _find_valid_matches(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    valid_matches = F.filter(
        find_all(text, pattern), lambda span: is_valid(span["value"])
    )
    return F.transform(valid_matches, lambda span: span.withField("kind", F.lit(kind)))


def _drop_overlapping_candidates(spans: Column) -> Column:
    def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
        next_start = F.coalesce(F.get(spans, index + 1)["start"], span["end"])
        is_disjoint = (max_ends[index] <= span["start"]) & (span["end"] <= next_start)
        return (span["kind"] != DISCOVERED_KIND) | is_disjoint

    return let(
        max_end_before(spans),
        lambda max_ends: F.filter(spans, lambda s, i: should_keep(max_ends, s, i)),
    )


def _with_context_patterns(pages: Column, span: Column) -> Column:
    """Build a mention with its patterns: the previous word, the previous two, and both neighbours.

    The value is stored only as a hash, and context words with digits or at signs are masked as
    ``#``. The ``counts`` field flags whether the mention is used as evidence to score its patterns.
    """
    start = span["start"]
    end = span["end"]
    value = span["value"]
    meets_min_length = F.length(value) >= _MIN_EVIDENCE_LENGTH
    is_evidence = (span["kind"] != DISCOVERED_KIND) | (
        meets_min_length & value.rlike(_EVIDENCE_REGEX)
    )
    is_ambiguous = ~is_evidence & value.rlike(_AMBIGUOUS_REGEX)
    left_context, right_context = (
        F.regexp_replace(
            F.lower(paged_substring(pages, window_start, window_end)),
            r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
            "#",
        )
        for window_start, window_end in (
            (F.greatest(start - _CONTEXT_CHARACTERS, F.lit(0)), start),
            (end, end + _CONTEXT_CHARACTERS),
        )
    )
    word_regex = r"[\p{L}#]++"

    def build_patterns(words: Column) -> Column:
        prev_word, second_prev_word = (
            F.try_element_at(words, F.lit(index)) for index in (-1, -2)
        )
        next_word = F.regexp_substr(right_context, F.lit(word_regex))
        patterns = F.array(
            F.when(~is_ambiguous, F.concat(prev_word, F.lit(" _"))),
            F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
            F.concat(prev_word, F.lit(" _ "), next_word),
        )
        return F.array_compact(patterns)

    def build_mention(patterns: Column) -> Column:
        # xxhash64 ignores nulls, so only ambiguous values get a separate instance per context.
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            span["kind"].alias("kind"),
            F.xxhash64(value, F.when(is_ambiguous, patterns)).alias("instance"),
            is_evidence.alias("counts"),
            patterns.alias("patterns"),
        )

    return let(
        let(F.regexp_extract_all(left_context, F.lit(word_regex), 0), build_patterns),
        build_mention,
    )
