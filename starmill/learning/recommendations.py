"""Recommend products based on their popularity and each customer's subcategory affinity.

A customer's next purchase is modelled as two draws: a subcategory, from their purchase distribution smoothed
toward the global one, and then a product, by its popularity within that subcategory. The best candidates are
therefore at the top of either the global ranking or the ranking of a subcategory they bought from. Searching
only those gives the exact top k without scoring any customer against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.joins import lookup
from starmill.operators.numbering import assign_surrogate_keys
from starmill.operators.rows import drop_null_keys, explode_range, union_all
from starmill.operators.versions import top_per_key
from starmill.reports.customers import filter_known_customers
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize, materialize_with_count

# Prior strength: the global distribution has the weight of this many of the customer's own purchases.
_PRIOR_PURCHASES = 40

# Key of the ranking of all products. Category codes are normalized to upper case, so none can collide with it.
_GLOBAL_RANKING = "all"

# A customer's purchases among this many top ranks of a ranking are stored in a single integer bitmask.
_TOP_RANK_COUNT = 64


def product_recommendations(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 10,
) -> DataFrame:
    """For each known customer who bought before `cutoff`, return the `top_k` products only others had bought by then."""
    purchases, purchase_count = materialize_with_count(
        _get_distinct_purchases(sales, customers, products, cutoff)
    )
    rankings = _rank_products(purchases)
    affinities = materialize(_get_customer_affinities(purchases, rankings))

    fits_in_bitmask = F.bit_count("owned_in_head") + top_k <= _TOP_RANK_COUNT
    unpurchased_ranks = union_all(
        [
            _find_top_unpurchased_ranks(affinities.filter(fits_in_bitmask), top_k),
            _find_fallback_unpurchased_ranks(
                materialize(affinities.filter(~fits_in_bitmask)),
                purchases,
                rankings,
                top_k,
            ),
        ]
    )

    # Each customer now has one row per ranking, so repartitioning by customer cannot overload a task.
    repartitioned = unpurchased_ranks.repartition(
        shuffle_partitions(sales.sparkSession), "customer_id"
    )
    candidate_ranks = repartitioned.withColumn("place", F.explode_outer("free"))
    score = F.col("buyers") * (
        F.col("taste") + _PRIOR_PURCHASES / max(purchase_count, 1)
    )
    candidates = lookup(candidate_ranks, rankings, ["list_id", "place"], "inner")
    scored = candidates.groupBy("customer_id", "product_number").agg(
        F.max(score).alias("appeal")
    )
    recommendations = top_per_key(
        scored,
        ["customer_id"],
        [F.desc("appeal"), "product_number"],
        top_k,
        "offer_rank",
    )
    return recommendations.select("customer_id", "offer_rank", "product_number")


def _get_distinct_purchases(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct (known customer, current product) pairs before the cutoff, with the subcategory as `shelf`."""
    by_product = drop_null_keys(products, ["product_number"]).groupBy(
        match_key("product_number").alias("product_number")
    )
    catalogue = by_product.agg(
        F.coalesce(F.min(match_key("category_id")), F.lit("")).alias("shelf")
    )
    pairs = sales.filter(F.col("sls_order_dt") < F.lit(cutoff)).select(
        F.col("sls_cust_id").alias("customer_id"),
        match_key("sls_prd_key").alias("product_number"),
    )
    return lookup(
        filter_known_customers(pairs.distinct(), customers),
        catalogue,
        "product_number",
        "inner",
    )


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products by descending `buyers`, per subcategory and globally. `place` is the zero-based rank."""
    popularity = purchases.groupBy("product_number", "shelf").agg(
        F.count("*").alias("buyers")
    )
    entries = popularity.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_RANKING)))
    )
    numbered = assign_surrogate_keys(
        entries, ["shelf", F.desc("buyers"), "product_number"], "position"
    )
    ranking_stats = numbered.groupBy("shelf").agg(
        F.min("position").alias("list_id"), F.sum("buyers").alias("list_purchases")
    )
    ranked = lookup(numbered, ranking_stats, "shelf", "inner").withColumns(
        {
            "place": F.col("position") - F.col("list_id"),
            "is_overall": F.col("shelf") == _GLOBAL_RANKING,
        }
    )
    return materialize(ranked.drop("shelf", "position"))


def _get_customer_affinities(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each customer's affinity (`taste`) for the global ranking and for each subcategory they bought from."""
    purchase_stats = (
        lookup(purchases, rankings, "product_number", "inner")
        .groupBy("customer_id", "list_id", "is_overall", "list_purchases")
        .agg(
            F.count("*").alias("bought"),
            F.expr(
                f"bit_or(if(place < {_TOP_RANK_COUNT}, shiftleft(1L, place), 0))"
            ).alias("owned_in_head"),
        )
    )
    affinity = F.when(F.col("is_overall"), 0.0).otherwise(
        F.col("bought") / F.col("list_purchases")
    )
    return purchase_stats.select(
        "customer_id", "list_id", affinity.alias("taste"), "bought", "owned_in_head"
    )


def _find_top_unpurchased_ranks(affinities: DataFrame, top_k: int) -> DataFrame:
    """Find the first `top_k` unpurchased ranks per customer and ranking, using the purchase bitmask."""
    max_rank_sql = f"least(bit_count(owned_in_head) + {top_k}, {_TOP_RANK_COUNT}) - 1"
    unpurchased_sql = f"filter(sequence(0, {max_rank_sql}), place -> getbit(owned_in_head, place) = 0)"
    return affinities.selectExpr(
        "customer_id",
        "list_id",
        "taste",
        f"slice({unpurchased_sql}, 1, {top_k}) AS free",
    )


def _find_fallback_unpurchased_ranks(
    affinities: DataFrame, purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Find the first `top_k` unpurchased ranks by anti-join, for the few customers whose bitmask is nearly full."""
    customer_purchases = lookup(purchases, affinities, "customer_id", "left_semi")
    purchased = lookup(customer_purchases, rankings, "product_number", "inner")
    # Scanning one extra rank per purchase in the ranking always leaves at least `top_k` unpurchased ranks.
    candidate_ranks = explode_range(
        affinities, F.lit(0), F.col("bought") + (top_k - 1), "place"
    )
    unpurchased = candidate_ranks.join(
        purchased, ["customer_id", "list_id", "place"], "left_anti"
    )
    top_ranks = top_per_key(
        unpurchased, ["customer_id", "list_id"], ["place"], top_k, "nth"
    )
    return top_ranks.groupBy("customer_id", "list_id", "taste").agg(
        F.collect_list("place").alias("free")
    )
