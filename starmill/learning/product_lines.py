"""Predict product lines with naive Bayes on name tokens, category and cost.

The model is a table of counts. Subtracting a product's own counts is equivalent to training without it,
so one pass yields a leave-one-out prediction for every product, labelled or not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.codes import PRODUCT_LINES
from starmill.functions.text import match_key
from starmill.operators.joins import lookup
from starmill.sources.scratch import materialize

PRODUCT_LINE_LABELS = tuple(PRODUCT_LINES.values())

# Pseudocount that smooths each feature's counts toward the class priors, limiting the influence of rare features.
_SMOOTHING = 10


def impute_product_line(products: DataFrame) -> DataFrame:
    """Each dimension row's `predicted_line`, learned from the labelled rows with other product numbers."""
    keyed = products.withColumn(
        "number", F.coalesce(match_key("product_number"), F.lit(""))
    )
    class_counts = keyed.agg(_line_counts()).first()[0]
    product_counts = keyed.groupBy("number").agg(_line_counts().alias("own"))
    other_counts = [
        F.lit(count + 1) - F.col("own")[label_index]
        for label_index, count in enumerate(class_counts)
    ]
    priors = F.array(
        *(count / sum(other_counts[1:], other_counts[0]) for count in other_counts)
    )
    features = materialize(
        lookup(keyed, product_counts, "number").select(
            "product_key",
            "product_line",
            "number",
            priors.alias("priors"),
            F.explode(_product_features()).alias("trait"),
        )
    )

    counts = lookup(
        features,
        features.groupBy("trait").agg(_line_counts().alias("everyone")),
        "trait",
    )
    counts = lookup(
        counts,
        features.groupBy("trait", "number").agg(_line_counts().alias("own")),
        ["trait", "number"],
    )

    def log_score(label_index: int) -> Column:
        prior = F.col("priors")[label_index]
        log_likelihood = F.log(
            (F.col("everyone")[label_index] - F.col("own")[label_index]) / prior
            + _SMOOTHING
        )
        # Decimal sums are order-independent, so near ties resolve deterministically.
        return F.log(F.max(prior)) + F.sum(log_likelihood.cast("decimal(8, 6)"))

    scores = [
        F.struct(log_score(i).alias("odds"), F.lit(label).alias("line"))
        for i, label in enumerate(PRODUCT_LINE_LABELS)
    ]
    return counts.groupBy("product_key", "product_line").agg(
        F.greatest(*scores)["line"].alias("predicted_line")
    )


def _line_counts() -> Column:
    return F.array(
        *(F.count_if(F.col("product_line") == label) for label in PRODUCT_LINE_LABELS)
    )


def _product_features() -> Column:
    """Build a feature array of name tokens, the category path and a log2 cost bucket. The array is never empty."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    category_path = F.concat_ws(":", F.lit("category"), "category", "subcategory")
    cost_bucket = F.concat_ws(
        ":", F.lit("cost"), F.floor(F.log2(F.greatest("cost", F.lit(1))))
    )
    return F.array_union(tokens, F.array(category_path, cost_bucket))
