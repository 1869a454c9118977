"""Unit tests for the column-level transformation rules."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmill.functions import aggregates, codes, dates, identifiers, text
from starmill.plans.silver import sales_repairs
from tests.awkward import INT_MAX, INT_MIN

TEXT_RULES = {
    "trim": (
        text.trim_text,
        {" a b ": "a b", "\ta\xa0": "\ta\xa0", "  ": "", None: None},
    ),
    "carriage returns": (
        text.strip_carriage_returns,
        {"Y\res\r": "Yes", "\r": "", " a ": " a ", None: None},
    ),
    "match key": (text.match_key, {"ab-é  ": "AB-É", " a": " A", None: None}),
    "stray spaces": (
        text.has_stray_spaces,
        {" a": True, "a ": False, "  ": False, "\ta": False, None: None},
    ),
    "trailing spaces": (
        lambda value: text.has_stray_spaces(value, trailing=True),
        {"a ": True, "a b": False},
    ),
    "padding": (
        text.is_padded,
        {"a\r": True, " a": True, "a\tb ": True, "a b\t": False, "": False},
    ),
    "marital status": (
        codes.decode_marital_status,
        {" m": "Married", "s ": "Single", "Married": "n/a", None: "n/a"},
    ),
    "gender code": (
        codes.decode_gender_code,
        {"f ": "Female", "M": "Male", "Male": "n/a", "M\r": "n/a"},
    ),
    "product line": (
        codes.decode_product_line,
        {"S ": "Other Sales", "t": "Touring", "Z": "n/a", None: "n/a"},
    ),
    "gender": (
        codes.normalize_gender,
        {"m \r": "Male", "FEMALE": "Female", "\r": "n/a", None: "n/a"},
    ),
    "country": (
        codes.normalize_country,
        {"usa\r": "United States", "de ": "Germany", "UK": "n/a", "\tUS": "n/a"},
    ),
    "own countries": (
        lambda value: codes.normalize_country(value, {"ES": "Spain"}),
        {"es": "Spain", "US": "n/a"},
    ),
    "category id": (
        lambda key: identifiers.split_product_key(key)[0],
        {"AA-BB-X-1": "AA_BB", "A": "A", None: None},
    ),
    "product number": (
        lambda key: identifiers.split_product_key(key)[1],
        {"AA-BB-X-1 ": "X-1 ", "AA-BB": ""},
    ),
    "separator": (
        identifiers.strip_key_separator,
        {"CU-000-1 ": "CU0001 ", None: None},
    ),
    "prefix": (
        identifiers.strip_key_prefix,
        {
            "ERPCU00000001": "CU00000001",
            "CU00000001 ": "CU00000001 ",
            " CU00000001": "0000001",
            None: None,
        },
    ),
}

# Maps (amount, quantity, price) to the expected (amount, price) under the "literal" and "derive" price rules.
REPAIR_CASES = {
    (50, 2, 25): ((50, 25), (50, 25)),
    (None, 2, 25): ((50, 25), (50, 25)),
    (-50, 2, 25): ((50, 25), (50, 25)),
    (51, 2, 25): ((50, 25), (50, 25)),
    (50, 2, None): ((50, None), (50, 25)),
    (50, 2, -25): ((50, -12), (50, 25)),
    (50, 2, 0): ((0, 0), (50, 25)),
    (100, 3, 0): ((0, 0), (99, 33)),
    (50, 0, 25): ((0, 25), (0, 25)),
    (50, 0, -25): ((0, None), (0, 25)),
    (50, -2, None): ((50, None), (-50, -25)),
    (50, None, 25): ((50, 25), (50, 25)),
    (-50, 2, None): ((None, None), (None, None)),
    (1, INT_MAX, INT_MAX): ((INT_MAX**2, INT_MAX), (INT_MAX**2, INT_MAX)),
    (1, -1, INT_MIN): ((INT_MIN, -INT_MIN), (INT_MIN, -INT_MIN)),
}


def apply_rule(frame, rule, values, dtype="string") -> dict:
    df = frame([(value,) for value in values], f"value {dtype}")
    return dict(df.repartition(1).select("value", rule(F.col("value"))).collect())


@pytest.mark.parametrize(("rule", "expected"), TEXT_RULES.values(), ids=TEXT_RULES)
def test_text_rules(frame, rule, expected):
    assert apply_rule(frame, rule, expected) == expected


@pytest.mark.parametrize(("position", "price_rule"), [(0, "literal"), (1, "derive")])
def test_amount_and_price_repairs(frame, position, price_rule):
    lines = frame(list(REPAIR_CASES), "sls_sales int, sls_quantity int, sls_price int")
    repairs = sales_repairs(price_rule)
    repaired = lines.select("*", repairs["sls_sales"], repairs["sls_price"]).collect()
    assert {row[:3]: row[3:] for row in repaired} == {
        line: results[position] for line, results in REPAIR_CASES.items()
    }


def test_unknown_price_rule_raises(spark):
    with pytest.raises(ValueError, match="price rule"):
        sales_repairs("guess")


def test_integer_date_parsing_matches_python_dates(frame):
    def get_expected_date(number: int) -> date | None:
        try:
            return (
                date(number // 10000, number // 100 % 100, number % 100)
                if len(str(number)) == 8
                else None
            )
        except ValueError:
            return None

    years = (0, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)
    numbers = [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ] + [-20240101, INT_MIN, INT_MAX]
    parsed = apply_rule(frame, lambda _: dates.parse_int_date("value"), numbers, "int")
    assert parsed == {number: get_expected_date(number) for number in numbers}


def test_strict_parsing_raises_only_on_invalid_eight_digit_dates(frame):
    def parse_strict(_):
        return dates.parse_int_date("value", strict=True)

    assert apply_rule(frame, parse_strict, [0, None, 20240229], "int") == {
        0: None,
        None: None,
        20240229: date(2024, 2, 29),
    }
    with pytest.raises(PySparkException, match="no such day: 20240230"):
        apply_rule(frame, parse_strict, [20240230], "int")


def test_only_dates_after_as_of_date_are_set_to_null(frame):
    expected = {
        date(1910, 1, 1): date(1910, 1, 1),
        date(2025, 1, 1): date(2025, 1, 1),
        date(2025, 1, 2): None,
    }
    assert (
        apply_rule(
            frame,
            lambda day: dates.null_future_dates(day, date(2025, 1, 1)),
            expected,
            "date",
        )
        == expected
    )


def test_age_for_leap_day_birthday_increments_after_february_28(frame):
    expected = {
        date(2030, 2, 28): 29,
        date(2030, 3, 1): 30,
        date(2000, 2, 29): 0,
        date(2000, 2, 28): -1,
        None: None,
    }
    assert (
        apply_rule(
            frame,
            lambda day: dates.age_on(day, F.lit(date(2000, 2, 29))),
            expected,
            "date",
        )
        == expected
    )


def test_first_known_label_takes_precedence(frame):
    df = frame(
        [("Male", "Female"), ("n/a", "Female"), (None, "Male"), ("n/a", None)],
        "crm string, erp string",
    )
    labels = [
        row[0] for row in df.select(codes.first_known_label("crm", "erp")).collect()
    ]
    assert labels == ["Male", "Female", "Male", "n/a"]


def test_aggregates_skip_nulls(frame):
    df = frame(
        [("none", None), ("one", 2), ("one", 2), ("one", None), ("two", 1), ("two", 2)],
        "k string, v int",
    )
    groups = df.groupBy("k").agg(
        aggregates.total("v"),
        aggregates.unique_value_or_null("v"),
        aggregates.has_conflicting_values("v"),
    )
    assert sorted(groups.collect()) == [
        ("none", 0, None, False),
        ("one", 4, 2, False),
        ("two", 3, None, True),
    ]
