"""Identity resolution: find customer ids that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup
from starmill.operators.rows import union_all
from starmill.operators.similarity import find_similar_texts
from starmill.operators.versions import top_per_key
from starmill.quality.checks import EARLIEST_BIRTHDATE
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

_BLOCKING_KEYS = ("bdate", "first_name")
_PERSON_KEYS = (*_BLOCKING_KEYS, "last_name")


def match_similar_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and first name, and last names within edit distance 2.

    Only distinct names are compared; matches are expanded into customer pairs at the end.
    """
    people = _normalize_people(customers, demographics)
    duplicate_names = people.groupBy(*_PERSON_KEYS).count().filter(F.col("count") > 1)
    exact_matches = duplicate_names.select(
        *_BLOCKING_KEYS,
        F.col("last_name").alias("text_a"),
        F.col("last_name").alias("text_b"),
        F.lit(0).alias("edit_distance"),
    )
    pairs = _join_customer_ids(
        union_all(
            [exact_matches, find_similar_texts(people, _BLOCKING_KEYS, "last_name")]
        ),
        people,
    )
    canonical_pairs = pairs.filter(F.col("id_a") != F.col("id_b")).select(
        F.least("id_a", "id_b").alias("customer_a"),
        F.greatest("id_a", "id_b").alias("customer_b"),
        "edit_distance",
    )
    return canonical_pairs.distinct()


def customer_identity_clusters(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Cluster customers transitively and return each with its cluster id (the minimum customer id) and size.

    Customers match on customer number, or as in `match_similar_customers`. Those sharing a number or name are
    linked only to the group's minimum id, so the edge count grows linearly rather than quadratically.
    """
    customers = materialize(
        customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname")
    )
    people = _normalize_people(customers, demographics)
    customer_numbers = customers.select(
        "cst_id", match_key("cst_key").alias("number")
    ).filter(F.col("number") != "")
    fuzzy_matches = _join_customer_ids(
        find_similar_texts(people, _BLOCKING_KEYS, "last_name"),
        _min_id_per_group(people, _PERSON_KEYS, "cst_id"),
    )
    edges = [
        _link_to_min_id(customer_numbers, ["number"]),
        _link_to_min_id(people, _PERSON_KEYS),
        fuzzy_matches.select("id_a", "id_b"),
    ]

    components = connected_components(union_all(edges))
    components_with_size = lookup(
        components, components.groupBy("component").count(), "component", "inner"
    )
    return customers.join(
        components_with_size, F.col("cst_id") == F.col("node"), "left"
    ).select(
        F.col("cst_id").alias("customer_id"),
        F.coalesce("component", "cst_id").alias("cluster_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )


def master_customers(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the latest record in each cluster from `customer_identity_clusters`, breaking ties by lowest id."""
    cluster_members = clusters.withColumnRenamed("customer_id", "cst_id").join(
        customers, "cst_id"
    )
    latest_records = top_per_key(
        cluster_members,
        ["cluster_id"],
        [F.desc_nulls_last("cst_create_date"), "cst_id"],
        1,
        "rank",
    )
    return latest_records.select("cluster_id", "cluster_size", *customers.columns)


def _normalize_people(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return one row per customer and valid birth date, with lowercased names. Both names must be non-empty."""
    normalized_names = customers.filter(
        (F.col("cst_firstname") != "") & (F.col("cst_lastname") != "")
    ).select(
        "cst_id",
        match_key("cst_key").alias("number"),
        F.lower("cst_firstname").alias("first_name"),
        F.lower("cst_lastname").alias("last_name"),
    )
    valid_demographics = demographics.filter(
        F.col("bdate") >= F.lit(EARLIEST_BIRTHDATE)
    )
    birth_dates = valid_demographics.select(
        match_key("cid").alias("number"), "bdate"
    ).distinct()
    return materialize(
        lookup(normalized_names, birth_dates, "number", "inner").drop("number")
    )


def _join_customer_ids(name_pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Expand name pairs into customer pairs (`id_a`, `id_b`), repartitioning by `id_a` before the join fans out."""

    def rename_with_suffix(suffix: str) -> DataFrame:
        return people.withColumnsRenamed(
            {"last_name": f"text_{suffix}", "cst_id": f"id_{suffix}"}
        )

    left_matches = lookup(
        rename_with_suffix("a"), name_pairs, [*_BLOCKING_KEYS, "text_a"], "inner"
    )
    repartitioned_df = left_matches.repartition(
        shuffle_partitions(people.sparkSession), "id_a"
    )
    return lookup(
        repartitioned_df, rename_with_suffix("b"), [*_BLOCKING_KEYS, "text_b"], "inner"
    )


def _min_id_per_group(
    df: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.min("cst_id").alias(output_col))


def _link_to_min_id(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    joined_df = lookup(
        df, _min_id_per_group(df, group_keys, "id_b"), list(group_keys), "inner"
    )
    return joined_df.select(F.col("cst_id").alias("id_a"), "id_b")
