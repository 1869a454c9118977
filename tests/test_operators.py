"""Compare the generic operators with brute-force results on small datasets with nulls, ties and hot keys."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators import conform, joins, numbering, quantiles, rows, versions
from starmill.operators.components import connected_components
from starmill.operators.cube import cube_with_distinct
from starmill.operators.itemsets import Baskets
from starmill.operators.similarity import find_similar_texts
from tests.support import to_multiset

small_ints = st.none() | st.integers(-3, 3)
letters = st.sampled_from([None, "", "a", "B", "é"])
timestamps = st.none() | st.builds(
    datetime, st.just(2024), st.just(3), st.integers(1, 3), st.sampled_from([0, 9])
)


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]


@given(st.lists(st.tuples(small_ints, letters), max_size=60))
def test_surrogate_keys_match_global_row_number(frame, as_if_large, records):
    df = frame(records, "n int, s string")
    expected_df = df.select(F.row_number().over(Window.orderBy("n", "s")) + 9, "*")
    assert to_multiset(
        numbering.assign_surrogate_keys(df, ["n", "s"], "key", first=10)
    ) == to_multiset(expected_df)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=16).select(F.lit("same").alias("s"))
    keyed_df = numbering.assign_surrogate_keys(duplicates_df, ["s"], "key")
    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 4001))
    assert len(keyed_df.inputFiles()) >= 4


def test_running_totals_accumulate_across_range_partitions(frame, as_if_large):
    amounts = sorted(
        random.Random(1).sample(range(-50, 2**40, 2**30), 200), reverse=True
    )
    totals_df = numbering.running_totals(
        frame([(a,) for a in amounts], "amount long"), [F.desc("amount")], "amount"
    )
    assert to_multiset(totals_df) == to_multiset(
        zip(
            amounts,
            range(1, 201),
            accumulate(amounts),
            [sum(amounts)] * 200,
            strict=True,
        )
    )


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_sort_order(frame):
    records = [
        (1, None, "a"),
        (1, 5, "z"),
        (1, 5, "y"),
        (1, 4, None),
        (2, None, "b"),
        (2, None, None),
    ]
    for ordering in (records, records[::-1]):
        latest_df = versions.latest_per_key(
            frame(ordering, "id int, day int, name string"), ["id"], ["day"]
        )
        assert to_multiset(latest_df) == to_multiset([(1, 5, "y"), (2, None, None)])


@given(st.lists(st.tuples(letters, timestamps, small_ints), min_size=20, max_size=80))
def test_validity_intervals_match_window_partitioned_by_key(frame, records):
    df = frame(records, "key string, start timestamp_ntz, id int")
    end = F.date_sub(
        F.lead(F.col("start").cast("date")).over(
            Window.partitionBy("key").orderBy("start", "id")
        ),
        1,
    )
    intervals_df = versions.close_validity_intervals(
        df, F.col("key"), "start", ["id"], "end"
    )
    assert to_multiset(intervals_df) == to_multiset(df.withColumn("end", end))


def test_hot_key_versions_stay_distributed_across_partitions(spark, as_if_large):
    start = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 5).cast("int"))
    df = spark.range(8000, numPartitions=8).withColumn("start", start)
    intervals_df = versions.close_validity_intervals(
        df, F.lit("hot"), "start", ["id"], "end"
    )
    partition_sizes = Counter(
        partition
        for partition, _ in intervals_df.select(F.spark_partition_id(), "end").collect()
    )
    assert max(partition_sizes.values()) < 4000
    assert intervals_df.filter(F.isnull("end")).count() == 1


@pytest.mark.parametrize("history", [5, 300])
def test_as_of_join_matches_latest_effective_version(frame, history):
    base_date = date(2020, 1, 1)
    version_rows = [
        ("long", base_date + timedelta(2 * n), n) for n in range(history)
    ] + [("short", base_date + timedelta(150), -1)]
    days = [None, *(base_date + timedelta(n) for n in range(-2, 2 * history + 2))]
    left_rows = list(product(["long", "short", "unknown", None], days))

    def get_expected_row(key, day):
        candidates = [
            (start, n)
            for k, start, n in version_rows
            if k == key and day and start <= day
        ]
        return key, day, *max(candidates, default=(None, None))

    versions_df = frame(version_rows, "key string, start date, n int")
    joined_df = versions.as_of_join(
        frame(left_rows, "key string, day date"), versions_df, "key", "day", "start"
    )
    assert to_multiset(joined_df) == to_multiset(
        get_expected_row(*row) for row in left_rows
    )


def test_hot_key_in_lookup_table_is_salted_without_changing_results(
    spark, frame, as_if_large
):
    row_count = 2 * joins.HOT_KEY_ROWS
    join_key = F.when(F.col("id") >= 3, "hot").when(F.col("id") > 0, "cold")
    lookup_df = spark.range(row_count, numPartitions=6).withColumn("known", join_key)
    left_df = frame(
        [("hot",), ("cold",), ("cold",), ("unknown",), (None,)], "asked string"
    )
    joined_df = joins.lookup_skewed(left_df, lookup_df, F.col("asked"), F.col("known"))
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(lookup_df, F.col("asked") == F.col("known"), "left")
    )
    assert max(count_rows_per_partition(joined_df)) <= 0.6 * row_count


def test_long_range_is_exploded_across_partitions(frame):
    ranges_df = frame([(1, 1000), (7, 7)], "first long, last long")
    exploded_df = rows.explode_range(
        ranges_df, F.col("first"), F.col("last"), "n", run_length=30
    )
    assert to_multiset(exploded_df) == to_multiset(
        [(7, 7, 7), *((1, 1000, n) for n in range(1, 1001))]
    )
    assert max(count_rows_per_partition(exploded_df)) < 300


@given(
    st.lists(
        st.tuples(letters, st.integers(-(2**17), 2**17) | st.integers(0, 3)),
        min_size=1,
        max_size=80,
    )
)
def test_quantiles_match_nearest_rank_method(frame, records):
    groups = defaultdict(list)
    for group, value in records:
        groups[group].append(value)
    percentiles = (1, 50, 95, 100)
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for group, values in groups.items()
    ]
    counts_df = quantiles.cumulate_counts(
        frame(records, "g string, v long").groupBy("g", "v").count(), ["g"], "v"
    )
    assert to_multiset(
        counts_df.groupBy("g").agg(
            *(quantiles.value_at_percentile("v", p) for p in percentiles)
        )
    ) == to_multiset(expected)


@given(
    st.lists(
        st.tuples(letters, small_ints, small_ints, small_ints), min_size=10, max_size=80
    )
)
def test_cube_with_distinct_matches_builtin_cube(frame, records):
    df = frame(records, "a string, b int, id int, amount int")
    agg_exprs = (
        F.grouping_id(),
        F.coalesce(F.sum("amount"), F.lit(0)),
        F.count_distinct("id"),
    )
    expected = [
        (grouping_id, a, b, *rest)
        for a, b, grouping_id, *rest in df.cube("a", "b").agg(*agg_exprs).collect()
    ]
    assert to_multiset(
        cube_with_distinct(df, ["a", "b"], {"amount": "amount"}, "id", "ids")
    ) == to_multiset(expected)


def test_connected_components_handle_long_chains_stars_and_cycles(frame):
    nodes = random.Random(2).sample(range(-1000, 1000), 400)
    chain = nodes[:300]
    star = nodes[300:380]
    cycle = nodes[380:399]
    isolated_node = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *[(isolated_node, isolated_node), (isolated_node, None), (chain[1], chain[0])],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert to_multiset(
        connected_components(frame(edges, "a long, b long"))
    ) == to_multiset(expected)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        previous, costs = costs, [row]
        for column, b in enumerate(right, start=1):
            costs.append(
                min(
                    previous[column] + 1, costs[-1] + 1, previous[column - 1] + (a != b)
                )
            )
    return costs[-1]


@pytest.mark.parametrize("blocks", [2, 12], ids=["large blocks", "small blocks"])
def test_find_similar_texts_returns_all_pairs_within_edit_distance_two(frame, blocks):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(150)}
    words |= {
        "x" * size + suffix for size in range(61, 69) for suffix in ("", "y", "yz")
    } | {"q" * 500, "q" * 499 + "r"}
    records = [(rng.randint(1, blocks), word) for word in sorted(words)]
    pairs = [
        (a[0], a[1], b[1], edit_distance(a[1], b[1]))
        for a, b in combinations(records, 2)
        if a[0] == b[0]
    ]
    matches_df = find_similar_texts(
        frame(records * 2, "block int, word string"), ["block"], "word"
    )
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[3] <= 2
    )


@pytest.mark.parametrize(
    ("min_count", "one_in", "block_size"), [(3, None, 256), (3, None, 4), (1, 12, 3)]
)
def test_frequent_itemsets_match_brute_force_counts(
    frame, min_count, one_in, block_size
):
    rng = random.Random(4)
    orders = [
        rng.choices("abcdefghijkl", k=rng.choice([1, 2, 3, 3, 4, 7])) for _ in range(60)
    ]
    orders += [list("abcdefghijklm") * 3, list("abcdefgh")]
    counts = Counter(
        s
        for order in orders
        for size in range(1, 14)
        for s in combinations(sorted(set(order)), size)
    )
    min_support = max(min_count, len(orders) / one_in if one_in else 0)
    frequent_itemsets = {
        items: count
        for items, count in counts.items()
        if len(items) > 1 and count >= min_support
    }

    records = [
        (f"order {number}", item)
        for number, order in enumerate(orders)
        for item in order
    ]
    baskets = Baskets(
        frame(records, "basket string, item string"), min_count, one_in, block_size
    )
    assert {
        tuple(row["items"]): row["count"] for row in baskets.frequent_sets().collect()
    } == frequent_itemsets
    assert sorted(baskets.frequent_pairs().collect()) == [
        (
            *items,
            count,
            pytest.approx(
                count * len(orders) / (counts[items[:1]] * counts[items[1:]])
            ),
        )
        for items, count in sorted(frequent_itemsets.items())
        if len(items) == 2
    ]


def test_conform_schema_reorders_casts_and_validates_columns(frame):
    target_schema = schemas.table(id=schemas.BIGINT, name=schemas.TEXT)
    df = frame(
        [("é" * 5, "spare", 1), (None, "spare", 2)], "name string, extra string, id int"
    )
    conformed_df = conform.conform_schema(df, target_schema, max_length=5)
    assert (conformed_df.dtypes, to_multiset(conformed_df)) == (
        [("id", "bigint"), ("name", "string")],
        to_multiset([(1, "é" * 5), (2, None)]),
    )
    with pytest.raises(PySparkException, match="name is longer than 4"):
        conform.conform_schema(df, target_schema, max_length=4).collect()
    with pytest.raises(ValueError, match="lack the declared columns id"):
        conform.conform_schema(df.drop("id"), target_schema)


def test_duplicate_keys_reports_single_null_key_only_with_flag_null(frame):
    df = frame([(1,), (1,), (2,), (None,)], "id int")
    assert to_multiset(rows.duplicate_keys(df, ["id"])) == to_multiset([(1, 2)])
    assert to_multiset(rows.duplicate_keys(df, ["id"], flag_null=True)) == to_multiset(
        [(1, 2), (None, 1)]
    )
