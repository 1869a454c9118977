"""Regex patterns that generate candidate PII spans, and the features used to classify them.

All quantifiers are possessive or bounded, and only start matching at the beginning of a character run. Matching
therefore takes linear time and does not grow the stack, even on megabytes of digits.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.llm.expressions import bind, chunked_scan


class SpanPattern(NamedTuple):
    """A span kind, its regex, and the prefilter in `_CLUES` that a text must pass before the regex is run."""

    kind: str
    clue: str
    pattern: str


# Matches of these strict patterns are always treated as PII if they pass `_is_valid`.
RULE_PATTERNS = (
    SpanPattern(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanPattern("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    SpanPattern("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    SpanPattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
)
# These loose patterns also match dates, prices, order numbers and hashes. Their matches may overlap.
CANDIDATE_PATTERNS = (
    SpanPattern(
        "local_phone", "digit", r"(?<![\w+])\(?\d{2,5}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\w)"
    ),
    SpanPattern("national_id", "digit", r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    SpanPattern(
        "account",
        "digit",
        r"(?<!\w)(?:[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){3,7}(?: ?\d{1,3})?|\d{4}(?:[ .-]?\d{4}){2,3})(?!\w)",
    ),
    SpanPattern(
        "network_address",
        "digit",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    SpanPattern("secret", "digit", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
    SpanPattern(
        "spelled_email",
        "spelling",
        r"(?<![\w.])[\w.]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z]{2,}+){1,4}",
    ),
)
KINDS = [span_pattern.kind for span_pattern in (*RULE_PATTERNS, *CANDIDATE_PATTERNS)]

# Prefilters are only an optimisation: each must accept every text that any of its patterns can match.
_CLUES = {
    "at": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelling": lambda text: text.rlike(r"[\[(]at[\])]| at "),
}

_CHARS_BEFORE = 32
_CHARS_AFTER = 12
# Each pattern defines one binary feature of the span's format or its lowercased left or right context.
_FORMAT_PATTERNS = (
    r"^\d+$",
    r"^\(\d+\)",
    r"^0",
    r"^[A-Z]{2}\d\d",
    r" ",
    r"-",
    r"\.",
    r"/",
    r"_",
    r"[A-Z]",
    r"[g-z]",
    r"[a-f]",
    r"[\[(](?:at|dot)",
    r" dot ",
    r"::|^(?:\w+:){5}",
    r"^\d{3}\D\d{2}\D\d{4}$",
    r"^\(?\d{3}\D+\d{3}\D\d{4}$",
    r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
    r"^\d{1,3}(?:[ .]\d{3}){1,8}$",
    r"^\w{8}-\w{4}-",
    r"^(?:AKIA|gh[a-z]_|sk[-_]|xox[a-z]-)",
)
_LEFT_CONTEXT_PATTERNS = (
    r"\b(?:call|cell|fax|mobile?|phone|t[eé]l\w*)\b",
    r"\b(?:passport|social security|ssn|tax id)\b",
    r"\b(?:account|card|carte|compte|cuenta|iban|konto|tarjeta)\b",
    r"(?:bearer|key|password|secret|token)\b",
    r"\b(?:address|contact|e?-?mail|from|host|write)\b",
    r"\b(?:build|checksum|commit|invoice|isbn|item|order|ref|serial|sha\w*|tracking|version)\b",
    r"[:=] ?[\"']?$",
    r"[#$€£] ?$",
    r"\d[ ,./-]?$",
    r"/$",
)
_RIGHT_CONTEXT_PATTERNS = (r"^[ ,./-]?\d", r"^ ?(?:€|(?:bytes|eur|km|people|usd)\b)")
_DIGIT_COUNTS = (7, 9, 10, 12, 16)
FEATURE_COUNT = (
    len(CANDIDATE_PATTERNS)
    + len(_FORMAT_PATTERNS)
    + len(_LEFT_CONTEXT_PATTERNS)
    + len(_RIGHT_CONTEXT_PATTERNS)
    + len(_DIGIT_COUNTS)
    + 1
)

_IPV4_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_candidate_spans(text: Column) -> Column:
    """Return a text's valid rule matches and all candidate matches, the latter with a `features` bitmask.

    Each span has `start` and `end` offsets in code points and a `kind` index into `KINDS`. Null text has no spans.
    """

    def add_features(matches: Column, chars: Column) -> Column:
        def featurise_span(span: Column) -> Column:
            features = F.when(
                span.kind >= len(RULE_PATTERNS), _encode_features(span, chars)
            ).alias("features")
            return F.struct(
                span.start.alias("start"),
                span.kind.alias("kind"),
                span.end.alias("end"),
                features,
            )

        return F.transform(matches, featurise_span)

    def with_context(matches: Column) -> Column:
        return bind(
            F.when(F.size(matches) > 0, code_points(text)),
            lambda chars: add_features(matches, chars),
        )

    return bind(F.filter(_find_matches(text), _is_valid), with_context)


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that `excerpt` can seek to any position in constant time."""
    return F.encode(text, "UTF-32")


def excerpt(chars: Column, start: Column, end: Column) -> Column:
    """Decode the range [`start`, `end`) from `code_points` output, truncating at the end of the text."""
    return F.decode(
        F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(chars, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def _find_matches(text: Column) -> Column:
    """Find each pattern's leftmost matches, deriving offsets from cumulative match and gap lengths."""

    def search(span_pattern: SpanPattern, prefilter_flags: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.when(
                F.size(values) > 0, F.split(text, span_pattern.pattern)
            ).alias("gaps")
            return F.struct(
                F.lit(KINDS.index(span_pattern.kind)).alias("kind"),
                values.alias("values"),
                gaps,
            )

        return F.when(
            prefilter_flags[span_pattern.clue],
            bind(F.regexp_extract_all(text, F.lit(span_pattern.pattern), 0), with_gaps),
        )

    def locate_spans(result: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"),
                result.kind.alias("kind"),
                end.alias("end"),
                value.alias("value"),
            )

        offset_deltas = F.transform(
            result["values"],
            lambda value, i: F.length(result.gaps[i]) + F.length(value),
        )
        return F.zip_with(
            result["values"],
            F.slice(
                chunked_scan(offset_deltas, operator.add), 2, F.size(result["values"])
            ),
            build_span,
        )

    prefilter_flags = F.struct(
        *(predicate(text).alias(name) for name, predicate in _CLUES.items())
    )
    results = bind(
        prefilter_flags,
        lambda flags: F.array(
            *(
                search(span_pattern, flags)
                for span_pattern in (*RULE_PATTERNS, *CANDIDATE_PATTERNS)
            )
        ),
    )
    return F.flatten(
        F.transform(
            F.filter(results, lambda result: result.gaps.isNotNull()), locate_spans
        )
    )


def _is_valid(span: Column) -> Column:
    digits = _extract_digits(span.value)
    return (
        F.when(
            span.kind == KINDS.index("ip"),
            span.value.rlike(
                rf"^(?:(?>{_IPV4_OCTET_PATTERN}\.)){{3}}{_IPV4_OCTET_PATTERN}$"
            ),
        )
        .when(
            span.kind == KINDS.index("card"),
            F.length(digits).between(14, 19) & bind(digits, _passes_luhn),
        )
        .when(span.kind == KINDS.index("phone"), F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(checksum: Column, position: Column) -> Column:
        value = (F.ascii(F.substring(digits, -position, F.lit(1))) - ord("0")) * (
            2 - position % 2
        )
        return checksum + F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _encode_features(span: Column, chars: Column) -> Column:
    def build_bitmask(inputs: Column) -> Column:
        n_digits = F.length(inputs.digits)
        flags = [
            *(
                span.kind == KINDS.index(span_pattern.kind)
                for span_pattern in CANDIDATE_PATTERNS
            ),
            *(span.value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
            *(inputs.before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
            *(inputs.after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
            *(n_digits >= threshold for threshold in _DIGIT_COUNTS),
            n_digits.between(12, 19) & _passes_luhn(inputs.digits),
        ]
        return F.aggregate(
            F.array(*flags),
            F.lit(0).cast("long"),
            lambda acc, bit: 2 * acc + bit.cast("long"),
        )

    left_context = F.lower(
        excerpt(chars, F.greatest(span.start - _CHARS_BEFORE, F.lit(0)), span.start)
    ).alias("before")
    right_context = F.lower(excerpt(chars, span.end, span.end + _CHARS_AFTER)).alias(
        "after"
    )
    return bind(
        F.struct(
            left_context, right_context, _extract_digits(span.value).alias("digits")
        ),
        build_bitmask,
    )
