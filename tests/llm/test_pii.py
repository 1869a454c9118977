"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmill.llm.corpus import read_table
from starmill.llm.pii import candidates
from starmill.llm.pii.detector import find_pii, fit_detector, redact_pii
from starmill.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import (
    DOCS_SCHEMA,
    find_changed_columns,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def supplied(spark):
    return read_table(spark, get_data_folder("sf0.01"), "documents")


@pytest.fixture(scope="module")
def detector(supplied):
    return fit_detector(generate_synthetic_examples(supplied))


def test_spans_marked_certain_match_reference_rules(frame, supplied, detector):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x@y.z",
        "1.2.3.4",
        "255.",
        "256",
        "000",
        "4111 1111 1111 1111",
        "+1 (555) 010-2345",
    ]
    fragments += "+@.- (0159é𝄞\n"
    docs_df = frame(
        [
            (n, "".join(rng.choices(fragments, k=rng.randrange(14))))
            for n in range(3_000)
        ],
        DOCS_SCHEMA,
    )
    for row in find_pii(
        docs_df.union(supplied.select("doc_id", "text")), detector
    ).collect():
        assert [span[:3] for span in row.spans if span.certain] == find_reference_spans(
            row.text
        ), row.text
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )


def test_accuracy_on_unseen_examples(supplied, detector):
    examples_df = generate_synthetic_examples(
        supplied, examples=3_000, seed=1
    ).withColumnRenamed("spans", "true")
    rows = find_pii(examples_df, detector).collect()

    def is_covered(row):
        return any(
            span.start <= row.true[0].start and span.end >= row.true[0].end
            for span in row.spans
        )

    positives = [row for row in rows if row.true]
    negatives = [row for row in rows if not row.true]
    assert sum(map(is_covered, positives)) > 0.95 * len(positives)
    assert sum(
        any(not span.certain for span in row.spans) for row in negatives
    ) < 0.02 * len(negatives)


def test_context_disambiguates_values_with_same_format(frame, detector):
    expected = {
        "Please call me at 2025550147 tonight.": "Please call me at [LOCAL_PHONE] tonight.",
        "Your order 2025550147 has shipped.": None,
        "His SSN is 123456789.": "His SSN is [NATIONAL_ID].",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567.": None,
        "Ask jo [at] example [dot] org, or ring (202) 555-0147.": "Ask [SPELLED_EMAIL], or ring [LOCAL_PHONE].",
        "Version 2.0 came on 2021-03-14 at 10:30:00 and cost 1 250 000 EUR.": None,
        "𝄞 +1 (202) 555-0147\ufeffé 10.0.0.1@example.com": "𝄞 [PHONE]\ufeffé [EMAIL]",
    }
    actual = (
        redact_pii(frame(list(enumerate(expected)), DOCS_SCHEMA), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        redacted or original for original, redacted in expected.items()
    ]


def test_prefilters_do_not_drop_candidates(frame, supplied, monkeypatch):
    # Generate synthetic email addresses in every obfuscated form the pattern supports.
    def generate_spellings(word):
        return [
            f" {word} ",
            *map("".join, product(["", " "], "[(", [word], "])", ["", " "])),
        ]

    texts = [
        f"jo{at}example{dot}org"
        for at, dot in product(
            generate_spellings("at"), [".", *generate_spellings("dot")]
        )
    ]
    obfuscated_df = frame([(text,) for text in texts], "text string")
    docs_df = obfuscated_df.union(supplied.select("text")).union(
        generate_synthetic_examples(supplied, examples=500).select("text")
    )

    def collect_candidate_spans():
        return {
            row.text: row.spans
            for row in docs_df.withColumn(
                "spans", candidates.find_candidate_spans(docs_df.text)
            ).collect()
        }

    prefiltered_spans = collect_candidate_spans()
    monkeypatch.setattr(
        candidates, "_CLUES", dict.fromkeys(candidates._CLUES, F.isnotnull)
    )
    assert [
        text
        for text, spans in collect_candidate_spans().items()
        if spans != prefiltered_spans[text]
    ] == []
    assert all(prefiltered_spans[text] for text in texts)


def test_redacts_emails_with_spelled_out_at_but_not_prose(frame, detector):
    # The addresses are synthetic.
    addresses = [
        "jo at example [dot] org",
        "jo at example(dot)org",
        "jo[at)example.org",
    ]
    expected = {
        f"Ask {address} today.": "Ask [SPELLED_EMAIL] today." for address in addresses
    }
    expected |= {
        text: text
        for text in [
            "Have a look at example.org today.",
            "We met at noon.Then we left.",
        ]
    }
    actual = (
        redact_pii(frame(list(enumerate(expected)), DOCS_SCHEMA), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == list(expected.values())


def test_handles_edge_case_rows_and_very_long_texts(frame, detector, capsys):
    clean_rows = [(1, None, 5), (2, "", None), (None, "x" * 500_000 + "@", 1)]
    clean_rows += [(3, "7 " * 30_000, 2), (4, "9" * 300_000, 3)]
    dense_pii_row = (5, "é a@b.c " * 20_000 + "x@" + "y." * 20_000 + "z", 0)
    docs_df = add_conflicting_columns(
        frame(
            [*clean_rows, dense_pii_row, dense_pii_row], f"{DOCS_SCHEMA}, n_chars long"
        ).repartition(2)
    )
    redacted_df = redact_pii(docs_df, detector)
    expected_text = "é [EMAIL] " * 20_000 + "[EMAIL]"
    assert to_multiset(redacted_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [*clean_rows, *[(5, expected_text, len(expected_text))] * 2]
    )
    assert find_changed_columns(redacted_df.filter(F.col("doc_id") == 1)) == set()
    plan = get_physical_plan(redacted_df, capsys)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_detector_can_be_fitted_on_empty_corpus(frame):
    empty_df = frame([], DOCS_SCHEMA)
    assert (
        redact_pii(
            empty_df, fit_detector(generate_synthetic_examples(empty_df, examples=300))
        ).count()
        == 0
    )
