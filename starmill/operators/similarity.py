"""Fuzzy matching of strings within an edit distance of two, at a cost linear in the block size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

MAX_EDITS = 2

# Up to this block size, pairwise comparison is cheaper than generating deletion variants.
SMALL_BLOCK_SIZE = 32

# The variant count is quadratic in string length, so only this prefix is used. No declared column is longer.
_VARIANT_PREFIX_LENGTH = 64


def find_similar_texts(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the distinct pairs `text_a` < `text_b` within each block that have an `edit_distance` of at most 2.

    Uses symmetric deletion: two such strings become equal after deleting up to two characters from each. Joining on
    those variants finds every pair and limits candidates to near matches, regardless of block size.
    """
    texts = df.select(*blocking_keys, text_col).distinct()
    block_sizes = texts.groupBy(*blocking_keys).count().filter(F.col("count") > 1)
    constant_variant = F.array(F.lit(0).cast("long"))
    variants = F.when(F.col("count") <= SMALL_BLOCK_SIZE, constant_variant).otherwise(
        _hash_deletion_variants(F.col(text_col))
    )
    repartitioned = lookup(
        texts, block_sizes, list(blocking_keys), "inner"
    ).repartition(shuffle_partitions(df.sparkSession), *blocking_keys, text_col)
    signatures = materialize(
        repartitioned.select(
            *blocking_keys, text_col, F.explode(variants).alias("variant")
        )
    )
    return (
        signatures.withColumnRenamed(text_col, "text_a")
        .join(
            signatures.withColumnRenamed(text_col, "text_b"),
            [*blocking_keys, "variant"],
        )
        .filter(F.col("text_a") < F.col("text_b"))
        .select(
            *blocking_keys,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDITS).alias("edit_distance")
        )
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _hash_deletion_variants(text: Column) -> Column:
    """Return the hashes of all variants of `text` with up to two characters deleted.

    The prefixes of two similar strings also share a deletion variant, so a long string is hashed by its
    prefix variants combined with each length that its full variants can have.
    """

    def single_deletions(value: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(value)),
            lambda pos: F.overlay(value, F.lit(""), pos, 1),
        )

    prefix = F.left(text, F.lit(_VARIANT_PREFIX_LENGTH))
    length = F.length(text)
    variants = F.concat(
        F.array(prefix),
        single_deletions(prefix),
        F.flatten(F.transform(single_deletions(prefix), single_deletions)),
    )
    lengths = F.sequence(
        *(
            F.greatest(bound, F.lit(_VARIANT_PREFIX_LENGTH))
            for bound in (length - MAX_EDITS, length)
        )
    )
    hashes = F.transform(
        lengths,
        lambda size: F.transform(variants, lambda variant: F.xxhash64(variant, size)),
    )
    return F.array_distinct(F.flatten(hashes))
