"""Train a PII detector and apply it using built-in Spark functions, without a shuffle."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import with_text
from starmill.llm.expressions import bind, last_element, chunked_scan, sorted_by
from starmill.llm.pii.boosting import (
    BoostedTrees,
    AggregatedExamples,
    fit_boosted_trees,
    calibrate,
    logistic,
)
from starmill.llm.pii.candidates import (
    RULE_PATTERNS,
    FEATURE_COUNT,
    KINDS,
    find_candidate_spans,
    code_points,
    excerpt,
)

# Minimum intersection over union with an annotated span of the same kind for a candidate to count as positive.
_MIN_AGREEMENT = 0.8
_HELD_OUT_EVERY = 3
# Threshold used for a kind that never reaches the target precision.
_REJECT_ALL_THRESHOLD = 2.0


class PiiDetector(NamedTuple):
    """Calibrated boosted trees and the minimum probability to accept a candidate of each of the `KINDS`."""

    trees: BoostedTrees
    thresholds: list[float]


def fit_detector(
    annotated: DataFrame,
    precision: float = 0.97,
    trees: int = 60,
    depth: int = 5,
    max_patterns: int = 100_000,
) -> PiiDetector:
    """Train on rows of `text` and labelled `spans` (`kind`, `start`, `end`), e.g. from `generate_synthetic_examples`.

    Candidates are aggregated by feature pattern in Spark, and the trees are fitted to the `max_patterns` most frequent.
    A third of the texts is held out to calibrate the probabilities and to select, for each kind, the lowest
    threshold of at least 0.5 that reaches the target `precision`.
    """
    held_out = (
        (F.pmod(F.xxhash64("text"), F.lit(_HELD_OUT_EVERY)) == 0)
        .cast("int")
        .alias("held_out")
    )
    candidates = annotated.select(
        held_out, "spans", F.inline(find_candidate_spans(F.col("text")))
    ).filter(F.isnotnull("features"))

    def matches_annotation(annotation: Column) -> Column:
        intersection = F.least(annotation.end, "end") - F.greatest(
            annotation.start, "start"
        )
        union = F.greatest(annotation.end, "end") - F.least(annotation.start, "start")
        return (annotation.kind == F.lit(KINDS)[F.col("kind")]) & (
            intersection >= _MIN_AGREEMENT * union
        )

    group_keys = ["held_out", "kind", "features"]
    pattern_counts = candidates.groupBy(group_keys).agg(
        F.count("*").alias("rows"), F.count_if(F.exists("spans", matches_annotation))
    )
    top_patterns = np.array(
        pattern_counts.orderBy(F.desc("rows"), *group_keys).take(max_patterns), np.int64
    ).reshape(-1, 5)
    is_held_out = top_patterns[:, 0] == 1
    kinds = top_patterns[:, 1]
    counts = top_patterns[:, 2:]

    model = fit_boosted_trees(
        AggregatedExamples(*counts[~is_held_out].T), FEATURE_COUNT, trees, depth
    )
    model = calibrate(model, AggregatedExamples(*counts[is_held_out].T))
    held_out_by_kind = (
        AggregatedExamples(*counts[is_held_out & (kinds == kind)].T)
        for kind in range(len(KINDS))
    )
    return PiiDetector(
        model,
        [
            _select_threshold(model, examples, precision)
            for examples in held_out_by_kind
        ],
    )


def detect_pii_spans(text: Column, detector: PiiDetector) -> Column:
    """Return the PII spans in the full text, sorted by `start` and then in `KINDS` order. Null text has no spans.

    Each span has a `kind`, `start` and `end` offsets in code points, a `score` and a `certain` flag. Rule matches
    (email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers) are certain and always
    reported, even if they overlap. Other candidates are included if the model accepts them and no span contains them.
    """
    return _format_spans(
        bind(
            _filter_accepted_spans(find_candidate_spans(text), detector),
            _drop_contained_spans,
        )
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with a placeholder such as "[EMAIL]". Overlapping spans share the first one's."""

    def replace_spans(pii_spans: Column, max_ends: Column, chars: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(excerpt(chars, max_ends[i], span.start), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(pii_spans, build_segment), ""),
            excerpt(chars, last_element(max_ends), F.length(text)),
        )

    def redact(pii_spans: Column) -> Column:
        precomputed = F.struct(
            chunked_scan(pii_spans.end, F.greatest).alias("reach"),
            code_points(text).alias("chars"),
        )
        return F.when(
            F.size(pii_spans) > 0,
            bind(precomputed, lambda x: replace_spans(pii_spans, x.reach, x.chars)),
        ).otherwise(text)

    return bind(spans, redact)


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a `spans` column with the result of `detect_pii_spans` for each row."""
    return docs.withColumn("spans", detect_pii_spans(F.col("text"), detector))


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact PII in `text`, preserving all rows and columns. Null texts and texts without PII are unchanged."""
    return with_text(
        docs, redact_spans(F.col("text"), detect_pii_spans(F.col("text"), detector))
    )


def _select_threshold(
    model: BoostedTrees, examples: AggregatedExamples, precision: float
) -> float:
    probabilities = logistic(model.margins(examples.features))
    distinct_scores = np.unique(probabilities[probabilities >= 0.5])
    for threshold in [0.5, *(distinct_scores[:-1] + distinct_scores[1:]) / 2]:
        accepted = probabilities >= threshold
        if (
            examples.positives[accepted].sum()
            >= precision * examples.rows[accepted].sum()
            > 0
        ):
            return float(threshold)
    return _REJECT_ALL_THRESHOLD


def _filter_accepted_spans(spans: Column, detector: PiiDetector) -> Column:
    """Add `score` and keep rule matches and spans that meet their kind's threshold, sorted by start, longest first."""

    def add_score(span: Column) -> Column:
        score = F.when(_is_rule_match(span), 1.0).otherwise(
            detector.trees.probability(span.features)
        )
        return span.withField("score", score)

    def is_accepted(span: Column) -> Column:
        return _is_rule_match(span) | (
            span.score >= F.lit(detector.thresholds)[span.kind]
        )

    return sorted_by(
        F.filter(F.transform(spans, add_score), is_accepted),
        lambda span: [span.start, -span.end, -span.score],
    )


def _drop_contained_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: _is_rule_match(span) | (span.end > max_ends[i])
        )

    return bind(chunked_scan(spans.end, F.greatest), filter_spans)


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "score"))
        return F.struct(
            F.lit(KINDS)[span.kind].alias("kind"),
            *fields,
            _is_rule_match(span).alias("certain"),
        )

    return F.transform(
        sorted_by(spans, lambda span: [span.start, span.kind]), format_span
    )


def _is_rule_match(span: Column) -> Column:
    return span.kind < len(RULE_PATTERNS)
