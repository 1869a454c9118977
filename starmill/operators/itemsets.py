"""Exact frequent itemset mining for baskets of any size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import hide_partitioning, lookup
from starmill.operators.numbering import assign_surrogate_keys
from starmill.operators.rows import union_all
from starmill.session import run_concurrently, shuffle_partitions
from starmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

BLOCK_SIZE = 256
_MAX_DEFERRED_ITEMS = 63


class Baskets:
    """Rows of (`basket`, `item`), preprocessed for frequent itemset mining.

    An itemset is frequent if it occurs in at least `min_count` baskets and, if `support_denominator` is given, has
    support of at least 1 / `support_denominator`. Infrequent items are pruned first. The rest get integer ids in
    ascending order of frequency, and each basket is stored as blocks of up to roughly `block_size` ids.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_count: int,
        support_denominator: int | None = None,
        block_size: int = BLOCK_SIZE,
    ):
        self._spark = rows.sparkSession
        block_counts = rows.groupBy("basket").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        # Collapse single-block baskets into one count, so that only large baskets are listed individually.
        size_summary = block_counts.groupBy(
            F.when(F.col("blocks") > 1, F.col("basket")).alias("basket"), "blocks"
        ).count()
        frequent_items = (
            rows.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        (self._sizes, basket_counts), items = run_concurrently(
            self._spark,
            [
                lambda: materialize_with_metric(
                    size_summary, F.array(F.sum("count"), F.count("basket"))
                ),
                lambda: assign_surrogate_keys(frequent_items, ["count", "item"], "id"),
            ],
        )
        self.count = basket_counts[0] or 0
        self._large_count = basket_counts[1]
        self.min_count = max(
            min_count,
            math.ceil(self.count / support_denominator) if support_denominator else 0,
        )
        self._items = items.filter(F.col("count") >= self.min_count).select(
            "id", "item"
        )

        encoded_items = hide_partitioning(
            lookup(lookup(rows, self._items, "item", "inner"), self._sizes, "basket")
        )
        blocks = encoded_items.groupBy(
            "basket", F.pmod(F.xxhash64("id"), "blocks").alias("block")
        )
        self._blocks = materialize(
            blocks.agg(F.sort_array(F.collect_set("id")).alias("ids"))
        )

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair (`item_a` < `item_b`) with its `count` and `lift`."""
        item_counts = self._members().groupBy("id").count().join(self._items, "id")
        pairs = self._frequent_id_pairs()
        for side in ("a", "b"):
            pairs = lookup(
                pairs,
                item_counts.toDF(side, f"count_{side}", f"name_{side}"),
                side,
                "inner",
            )
        return pairs.select(
            F.least("name_a", "name_b").alias("item_a"),
            F.greatest("name_a", "name_b").alias("item_b"),
            "count",
            (
                F.col("count")
                * float(self.count)
                / (F.col("count_a").cast("double") * F.col("count_b"))
            ).alias("lift"),
        )

    def frequent_sets(self) -> DataFrame:
        """Return each frequent itemset of size two or more as a sorted `items` array with its `count`.

        Itemsets grow one item at a time, as in the Apriori algorithm. Baskets are only tested against candidates
        built from frequent itemsets, and are never expanded into all of their subsets.
        """
        pairs = self._frequent_id_pairs()
        itemsets, itemset_count = materialize_with_count(
            pairs.select(F.array("a").alias("stem"), F.col("b").alias("id"), "count")
        )
        levels = [itemsets]
        extensions = itemsets.select(
            F.col("stem")[0].alias("id"), F.col("id").alias("next_id")
        )
        empty_prefix = F.array().cast("array<bigint>")
        occurrences = self._members().withColumn("stem", empty_prefix)
        candidates = extensions.withColumn("stem", empty_prefix)
        occurrences = materialize(_extend_itemsets(occurrences, candidates))
        while itemset_count:
            prefix_extensions = itemsets.select("stem", F.col("id").alias("next_id"))
            candidates = itemsets.join(extensions, "id").join(
                prefix_extensions, ["stem", "next_id"], "left_semi"
            )
            occurrences = materialize(_extend_itemsets(occurrences, candidates))
            support_counts = occurrences.groupBy("stem", "id").count()
            itemsets, itemset_count = materialize_with_count(
                support_counts.filter(F.col("count") >= self.min_count)
            )
            levels.append(itemsets)

        encoded_itemsets = union_all(levels).select(
            F.array_append("stem", F.col("id")).alias("ids"), "count"
        )
        decoded_items = lookup(
            encoded_itemsets.withColumn("id", F.explode("ids")),
            self._items,
            "id",
            "inner",
        )
        return (
            decoded_items.groupBy("ids", "count")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .drop("ids")
        )

    def _members(self) -> DataFrame:
        return self._blocks.select("basket", F.explode("ids").alias("id"))

    def _frequent_id_pairs(self) -> DataFrame:
        """Return the frequent id pairs (`a` < `b`) with their `count`.

        Up to `min_count` - 1 of the largest baskets skip pair generation, since any frequent pair must also occur
        in another basket. A per-item bitmask then adds these deferred baskets to the candidate pairs' counts.
        """
        large_baskets = self._sizes.filter(F.isnotnull("basket")).orderBy(
            F.desc("blocks"), "basket"
        )
        deferred_count = min(self._large_count, self.min_count - 1, _MAX_DEFERRED_ITEMS)
        deferred_baskets = (
            [row.basket for row in large_baskets.take(deferred_count)]
            if deferred_count
            else []
        )
        blocks = self._blocks.filter(~F.col("basket").isin(deferred_baskets))

        pairs = _generate_intra_block_pairs(blocks)
        if self._large_count > deferred_count:
            pairs = pairs.unionByName(
                _generate_cross_block_pairs(blocks, shuffle_partitions(self._spark))
            )
        pair_counts = (
            pairs.groupBy("a", "b")
            .count()
            .filter(F.col("count") >= self.min_count - deferred_count)
        )
        if deferred_baskets:
            basket_bit = F.map_from_arrays(
                F.lit(deferred_baskets), F.lit([2**n for n in range(deferred_count)])
            )[F.col("basket")]
            bitmasks = (
                self._members()
                .filter(F.col("basket").isin(deferred_baskets))
                .groupBy("id")
                .agg(F.bit_or(basket_bit))
            )
            for side in ("a", "b"):
                pair_counts = lookup(
                    pair_counts, bitmasks.toDF(side, f"marks_{side}"), side
                )
            deferred_support = F.zeroifnull(
                F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b")))
            )
            pair_counts = pair_counts.select(
                "a", "b", (F.col("count") + deferred_support).alias("count")
            )
        return pair_counts.filter(F.col("count") >= self.min_count)


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded_df = blocks.select("ids", F.posexplode("ids").alias("position", "a"))
    return exploded_df.select(
        "a", F.explode(F.slice("ids", F.col("position") + 2, F.size("ids"))).alias("b")
    )


def _generate_cross_block_pairs(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Generate item pairs across the blocks of each large basket, repartitioning by block pair to avoid skew."""
    large_basket_blocks = blocks.filter(F.isnotnull("block"))
    block_pairs = large_basket_blocks.join(
        large_basket_blocks.toDF("basket", "other_block", "other_ids"), "basket"
    )
    repartitioned_df = block_pairs.filter(
        F.col("block") < F.col("other_block")
    ).repartition(num_partitions, "basket", "block", "other_block")
    item_pairs = repartitioned_df.withColumn("one", F.explode("ids")).withColumn(
        "other", F.explode("other_ids")
    )
    return item_pairs.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )


def _extend_itemsets(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the baskets containing each candidate (`stem`, `id`, `next_id`), given those containing (`stem`, `id`)."""
    basket_candidates = occurrences.join(
        candidates.select("stem", "id", "next_id"), ["stem", "id"]
    )
    matches = basket_candidates.join(
        occurrences.withColumnRenamed("id", "next_id"),
        ["basket", "stem", "next_id"],
        "left_semi",
    )
    return matches.select(
        "basket",
        F.array_append("stem", F.col("id")).alias("stem"),
        F.col("next_id").alias("id"),
    )
