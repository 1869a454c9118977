"""The models outperform simple baselines on held-out data, avoid data leakage and handle edge cases."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmill.learning import (
    anomalies,
    forecast,
    product_lines,
    queries,
    recommendations,
    repeat_purchases,
    segments,
)
from starmill.periods import HORIZON_MONTHS, TRAINING_CUTOFF
from starmill.plans.layers import open_layers
from tests.support import to_multiset, get_data_folder, run_statement

HORIZON_END = date(2024, 12, 31)


def normalize_product_number(number: str | None) -> str | None:
    return number and number.rstrip(" ").upper()


def read_purchases(folder: str) -> tuple[dict[int, set[str]], set[tuple[int, str]]]:
    """Return pre-cutoff purchases by customer, and the (customer, product) pairs bought in the next six months.

    Only known customers and current products are included.
    """
    catalogue = {
        normalize_product_number(row.product_number)
        for row in run_statement("dim_products", folder)
    } - {None}
    history, holdout = defaultdict(set), set()
    for line in run_statement("known_customer_sales", folder):
        if (product := normalize_product_number(line.sls_prd_key)) in catalogue:
            if line.sls_order_dt < TRAINING_CUTOFF:
                history[line.sls_cust_id].add(product)
            elif line.sls_order_dt <= HORIZON_END:
                holdout.add((line.sls_cust_id, product))
    return history, holdout


def test_segments_have_lower_inertia_than_revenue_quintiles(spark):
    folder = get_data_folder("sf0.01")
    rows = sorted(queries.customer_segments(spark, folder).collect())
    scores = sorted(run_statement("customer_rfm_scores", folder))
    assert [row[:4] for row in rows] == [row[:4] for row in scores]

    log_features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )

    segment_ids = np.array([row.segment for row in rows])
    quintiles = np.array([row.m_score - 1 for row in scores])
    assert set(segment_ids) == set(range(5))
    assert (
        compute_squared_distances(segment_ids).argmin(axis=0) == segment_ids
    ).mean() >= 0.95
    quintile_inertia = quintiles.choose(compute_squared_distances(quintiles)).sum()
    assert (
        segment_ids.choose(compute_squared_distances(segment_ids)).sum()
        <= 0.8 * quintile_inertia
    )


@pytest.mark.parametrize(
    ("amounts", "count"), [([7], 1), ([-5, 0, 0], 1), ([-5, 0, 9, 9], 2)]
)
def test_identical_customers_share_segment_in_small_datasets(frame, amounts, count):
    rfm = frame(
        [(3, 1, amount) for amount in amounts],
        "recency_days int, frequency long, monetary long",
    )
    assert (
        len(
            {row.segment for row in segments.customer_segments(rfm).collect()}
            & set(range(5))
        )
        == count
    )


def test_repeat_purchase_scores_meet_auc_and_brier_thresholds(spark):
    scored = queries.score_repeat_purchases(spark, get_data_folder("sf0.01")).toPandas()
    positives = scored.bought_again.sum()
    negatives = (~scored.bought_again).sum()
    rank_sum = scored.score.rank()[scored.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.78
    assert ((scored.score - scored.bought_again) ** 2).mean() < scored.bought_again.var(
        ddof=0
    )


def test_every_pre_cutoff_buyer_gets_probability_and_true_label(spark, awkward):
    lines = run_statement("known_customer_sales", awkward)
    prior_buyers = {
        line.sls_cust_id for line in lines if line.sls_order_dt < TRAINING_CUTOFF
    }
    holdout_buyers = {
        line.sls_cust_id
        for line in lines
        if TRAINING_CUTOFF <= line.sls_order_dt <= HORIZON_END
    }
    rows = queries.score_repeat_purchases(spark, awkward).collect()
    assert to_multiset(
        (row.customer_id, row.bought_again) for row in rows
    ) == to_multiset((c, c in holdout_buyers) for c in prior_buyers)
    assert all(0 <= row.score <= 1 for row in rows)


def test_recommendations_outperform_popularity_baseline(spark):
    folder = get_data_folder("sf0.1")
    history, holdout = read_purchases(folder)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    baseline = {
        (c, p)
        for c, purchased in history.items()
        for p in islice((p for p in ranked if p not in purchased), 10)
    }
    recommended = {
        (row.customer_id, row.product_number)
        for row in queries.recommend_products(spark, folder).collect()
    }
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > len(baseline & holdout)


@pytest.mark.parametrize("supplied", [True, False])
def test_recommends_ten_unpurchased_products_or_all_remaining(spark, awkward, supplied):
    folder = get_data_folder("sf0.001") if supplied else awkward
    history, _ = read_purchases(folder)
    sold = set().union(*history.values())
    recommended = defaultdict(dict)
    for customer, rank, product in queries.recommend_products(spark, folder).collect():
        recommended[customer][product] = rank
    assert recommended.keys() <= history.keys()
    for customer, purchased in history.items():
        assert recommended[customer].keys() <= sold - purchased
        assert sorted(recommended[customer].values()) == list(
            range(1, min(10, len(sold - purchased)) + 1)
        )


def test_recommends_lower_ranked_products_when_top_ranked_are_already_purchased(frame):
    numbers = [f"P-{n:03}" for n in range(200)]
    purchase_counts = [1, 54, 55, 64, 150, 195, 200]
    lines = [
        (count, number, date(2024, 1, 1))
        for count in purchase_counts
        for number in numbers[:count]
    ]
    recommended = recommendations.product_recommendations(
        frame(lines, "sls_cust_id long, sls_prd_key string, sls_order_dt date"),
        frame([(count,) for count in purchase_counts], "cst_id long"),
        frame(
            [(number, "SH_TN") for number in numbers],
            "product_number string, category_id string",
        ),
        TRAINING_CUTOFF,
    )
    expected = [
        (count, *entry)
        for count in purchase_counts
        for entry in enumerate(numbers[count:][:10], start=1)
    ]
    assert to_multiset(recommended) == to_multiset(expected)


def test_recommendations_match_brute_force_top_ten(spark):
    folder, categories = get_data_folder("sf0.01"), {}
    for row in sorted(
        run_statement("dim_products", folder),
        key=lambda row: normalize_product_number(row.category_id) or "",
    ):
        categories.setdefault(
            normalize_product_number(row.product_number),
            normalize_product_number(row.category_id),
        )
    history, _ = read_purchases(folder)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(map(categories.get, buyer_counts.elements()))
    recommended = defaultdict(list)
    for customer, _, product in sorted(
        queries.recommend_products(spark, folder).collect()
    ):
        recommended[customer].append(product)

    affinities = {
        customer: Counter(map(categories.get, products))
        for customer, products in history.items()
    }
    assert sum(len(affinity) >= 5 for affinity in affinities.values()) > 500
    for customer, affinity in affinities.items():
        weights = {
            category: affinity[category] / total + 40 / category_totals.total()
            for category, total in category_totals.items()
        }
        candidates = (
            (-buyer_counts[p] * weights[categories[p]], p)
            for p in buyer_counts.keys() - history[customer]
        )
        assert recommended[customer] == [
            product for _, product in heapq.nsmallest(10, candidates)
        ]


def test_forecast_uses_full_sales_history(spark):
    layers = open_layers(spark, get_data_folder("sf0.001"))
    products = layers.products_with("category")
    recent_sales = layers.sales.where("sls_order_dt >= '2021-07-01'")
    full_forecast = to_multiset(
        forecast.forecast_category_demand(layers.sales, products, TRAINING_CUTOFF, 6)
    )
    assert not full_forecast & to_multiset(
        forecast.forecast_category_demand(recent_sales, products, TRAINING_CUTOFF, 6)
    )


def test_forecast_outperforms_prior_year_average(spark):
    folder = get_data_folder("sf0.1")
    columns = "category, sls_order_dt, sls_quantity"
    lines = pd.DataFrame(
        run_statement("sales_with_products", folder, columns),
        columns=["category", "day", "units"],
    )
    lines = lines.dropna().query("units > 0")
    prior_year_units = (
        lines[lines.day.between(date(2023, 7, 1), date(2024, 6, 30))]
        .groupby("category")
        .units.sum()
    )
    monthly_units = lines.groupby(
        ["category", lines.day.map(lambda day: day.replace(day=1))]
    ).units.sum()

    rows = queries.forecast_category_demand(spark, folder).collect()
    assert (
        len(rows)
        == HORIZON_MONTHS * lines[lines.day < TRAINING_CUTOFF].category.nunique()
    )
    assert all(row.actual_units == monthly_units.get(row[:2], 0) for row in rows)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert error <= 0.75 * sum(
        abs(prior_year_units.get(row.category, 0) / 12 - row.actual_units)
        for row in rows
    )


def test_forecast_captures_seasonality_and_trend_and_ignores_outlier_quantity(frame):
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ][6:30]
    lines = [
        ("tent", month, 1)
        for index, month in enumerate(months)
        for _ in range((100 if index < 12 else 150) * (3 if month.month == 7 else 1))
    ]
    lines += [
        ("tent", date(2024, 1, 5), 99999),
        ("tent", None, 1),
        ("sled", date(2001, 1, 1), 1),
        (None, months[0], 1),
    ]
    sales = frame(lines, "sls_prd_key string, sls_order_dt date, sls_quantity int")
    products = frame(
        [("TENT", "Shelter"), ("SLED", "Winter")],
        "product_number string, category string",
    )
    rows = sorted(
        forecast.forecast_category_demand(sales, products, TRAINING_CUTOFF, 2).collect()
    )
    assert [row.forecast_units for row in rows] == pytest.approx(
        [675, 225, 0, 0], rel=0.02
    )


@pytest.mark.parametrize("model", ["scores", "offers", "forecast"])
def test_sales_on_or_after_cutoff_do_not_leak_into_models(spark, model):
    layers = open_layers(spark, get_data_folder("sf0.001"))

    def predict(sales):
        if model == "scores":
            return repeat_purchases.repeat_purchase_scores(
                sales, layers.customers, TRAINING_CUTOFF, HORIZON_MONTHS
            )
        if model == "offers":
            return recommendations.product_recommendations(
                sales, layers.customers, layers.dim_products, TRAINING_CUTOFF
            )
        return forecast.forecast_category_demand(
            sales, layers.dim_products, TRAINING_CUTOFF, HORIZON_MONTHS
        )

    training_sales = layers.sales.where(
        F.col("sls_order_dt") < F.lit(TRAINING_CUTOFF)
    ).repartition(5)
    label_columns = ("bought_again", "actual_units")
    assert to_multiset(predict(layers.sales).drop(*label_columns)) == to_multiset(
        predict(training_sales).drop(*label_columns)
    )


def test_product_line_imputation_halves_majority_class_error(spark):
    labelled = (
        queries.impute_product_line(spark, get_data_folder("sf0.01"))
        .where("product_line <> 'n/a'")
        .collect()
    )
    majority_count = max(Counter(row.product_line for row in labelled).values())
    assert (
        sum(row.predicted_line != row.product_line for row in labelled)
        <= (len(labelled) - majority_count) / 2
    )


def test_labels_do_not_leak_into_predictions_for_same_product_number(spark, awkward):
    products = open_layers(spark, awkward).dim_products
    is_duplicate = F.col("product_number") == "P-1"
    product_keys = {row.product_key for row in products.where(is_duplicate).collect()}
    assert len(product_keys) > 1

    predictions = []
    for label in ("Road", "Touring", "n/a"):
        relabelled = products.withColumn(
            "product_line", F.when(is_duplicate, label).otherwise(F.col("product_line"))
        )
        rows = product_lines.impute_product_line(relabelled).collect()
        assert len(rows) == products.count() and {
            row.predicted_line for row in rows
        } <= set(product_lines.PRODUCT_LINE_LABELS)
        predictions.append(
            {
                row.product_key: row.predicted_line
                for row in rows
                if row.product_key in product_keys
            }
        )
    assert predictions[0] == predictions[1] == predictions[2]


def test_detects_injected_anomalies_without_flagging_weekends(frame):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    outage_day = days[50]
    spike_day = days[100]
    outlier_day = days[150]
    sentinel_day = date(9999, 12, 31)
    lines = []
    for country in ("France", None):
        for day in days:
            count = round(rng.gauss(1, 0.05) * (160 if day.weekday() >= 5 else 80))
            count *= {outage_day: 0, spike_day: 2}.get(day, 1) if country is None else 1
            lines += [
                (country, "Shelter", day, rng.randint(5, 15)) for _ in range(count)
            ]
    lines += [("France", "Shelter", outlier_day, 99999), ("France", "Shelter", None, 5)]
    lines += [("France", "Shelter", sentinel_day, None)] * 5000

    flat = frame(
        lines, "country string, category string, order_date date, sales_amount long"
    )
    detected = anomalies.detect_sales_anomalies(flat, days[-1] + timedelta(1)).where(
        "scope = 'market'"
    )
    assert to_multiset(
        detected.select("country", "order_date", "finding").distinct()
    ) == to_multiset(
        [
            (None, outage_day, "silent"),
            (None, spike_day, "spike"),
            ("France", outlier_day, "spike"),
            ("France", sentinel_day, "stray_date"),
        ]
    )


def test_occasional_sales_in_low_volume_market_are_not_anomalies(frame):
    rng = random.Random(6)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    lines = [("France", "Shelter", day, rng.randint(20, 900)) for day in days]
    lines += [
        ("Canada", "Shelter", day, rng.randint(20, 900)) for day in rng.sample(days, 4)
    ]
    flat = frame(
        lines, "country string, category string, order_date date, sales_amount long"
    )
    assert (
        anomalies.detect_sales_anomalies(flat, days[-1] + timedelta(1)).collect() == []
    )


def test_detects_outages_of_varying_length_with_few_false_positives(spark):
    starts = {
        1: date(2021, 9, 14),
        7: date(2022, 2, 7),
        21: date(2022, 7, 4),
        120: date(2023, 3, 1),
    }
    as_of, starts[12] = date(2024, 12, 18), date(2024, 12, 6)
    outage_days = {
        start + timedelta(n) for length, start in starts.items() for n in range(length)
    }
    flat = open_layers(spark, get_data_folder("sf0.1")).sales_with(
        "country", "category"
    )
    flat = flat.where(
        ~F.col("order_date").isin(outage_days)
        & ~F.col("order_date").between(as_of, HORIZON_END)
    )
    detected = anomalies.detect_sales_anomalies(flat, as_of).collect()

    assert {
        row.order_date
        for row in detected
        if (row.scope, row.finding) == ("all", "silent")
    } == outage_days
    other_anomalies = [
        row
        for row in detected
        if row.order_date not in outage_days and 2021 <= row.order_date.year <= 2024
    ]
    assert {row.finding for row in other_anomalies} <= {"spike", "silent"}
    # Normal zero-sales days in a low-volume market may extend an outage, but must never trigger one on their own.
    for market in {row[1:3] for row in other_anomalies}:
        days = sorted(
            {
                row.order_date
                for row in detected
                if row[1:3] == market and row.finding == "silent"
            }
        )
        runs = groupby(enumerate(days), lambda entry: entry[1] - timedelta(entry[0]))
        assert all(any(day in outage_days for _, day in run) for _, run in runs)
    market_days = flat.select("country", "category", "order_date").distinct().count()
    assert (
        len({row[1:4] for row in other_anomalies if row.scope == "market"})
        < 0.005 * market_days
    )


def test_weekly_non_trading_day_is_not_an_outage(frame):
    days = [
        day
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(120))
        if day.weekday() != 6
    ]
    lines = [("France", "Shelter", day, 10) for day in days if day != days[40]] * 100
    flat = frame(
        lines, "country string, category string, order_date date, sales_amount long"
    )
    assert {
        row.order_date
        for row in anomalies.detect_sales_anomalies(flat, days[-1]).collect()
    } == {days[40]}
