"""Named queries for the machine learning models. `folder` is a warehouse or a folder of Parquet feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.learning import (
    anomalies,
    forecast,
    product_lines,
    recommendations,
    repeat_purchases,
    segments,
)
from starmill.periods import AS_OF, HORIZON_MONTHS, TRAINING_CUTOFF
from starmill.plans.layers import open_layers
from starmill.reports.customers import customer_rfm_values


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    layers = open_layers(spark, folder)
    return segments.customer_segments(
        customer_rfm_values(layers.sales, layers.customer_ids, as_of)
    )


def score_repeat_purchases(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each customer's probability of buying again within six months of the cutoff, and the actual outcome."""
    layers = open_layers(spark, folder)
    return repeat_purchases.repeat_purchase_scores(
        layers.sales, layers.customer_ids, cutoff, HORIZON_MONTHS
    )


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet bought, based on purchases before the cutoff."""
    layers = open_layers(spark, folder)
    products = layers.products_with("category_id")
    return recommendations.product_recommendations(
        layers.sales, layers.customer_ids, products, cutoff
    )


def forecast_category_demand(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual monthly units per category for the six months from the cutoff."""
    layers = open_layers(spark, folder)
    return forecast.forecast_category_demand(
        layers.sales, layers.products_with("category"), cutoff, HORIZON_MONTHS
    )


def impute_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every product's line, for imputing 'n/a' values and identifying suspect labels."""
    return product_lines.impute_product_line(open_layers(spark, folder).dim_products)


def detect_sales_anomalies(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect daily sales anomalies by country and category that suggest a broken feed or an unusual event."""
    return anomalies.detect_sales_anomalies(
        open_layers(spark, folder).sales_with("country", "category"), as_of
    )
