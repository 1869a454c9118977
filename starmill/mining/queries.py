"""Named queries for basket analysis and identity resolution. `folder` is a warehouse or a folder of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from starmill.mining import baskets, identity
from starmill.plans.layers import open_layers


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return baskets.products_bought_together(open_layers(spark, folder).sales)


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two or more products, as candidates for bundles."""
    return baskets.frequent_baskets(open_layers(spark, folder).sales)


def match_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of likely duplicate customers, using fuzzy matching on last name."""
    layers = open_layers(spark, folder)
    return identity.match_similar_customers(layers.customers, layers.demographics)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers or similar names."""
    layers = open_layers(spark, folder)
    return identity.customer_identity_clusters(layers.customers, layers.demographics)


def master_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers to one master record per person, so each is counted and contacted only once."""
    layers = open_layers(spark, folder)
    clusters = identity.customer_identity_clusters(
        layers.customers, layers.demographics
    )
    return identity.master_customers(layers.customers, clusters)
