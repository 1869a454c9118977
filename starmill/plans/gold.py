"""Gold star schema: the customer dimension, product dimension and sales fact, built from the silver tables.

All joins preserve unmatched rows, and duplicate source keys fan out the rows that match them.
Each full build reassigns surrogate keys, so a fact table is only valid with the dimensions it was built from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import unique_value_or_null, has_conflicting_values
from starmill.functions.codes import UNKNOWN, known, first_known_label
from starmill.functions.text import match_key
from starmill.operators.grid import choose_grid_shape, grid_join
from starmill.operators.joins import (
    RowSample,
    get_frequent_key_matches,
    find_hot_keys,
    is_too_large_to_broadcast,
    lookup,
    lookup_skewed,
    flag_known_keys,
    prefilter_matches,
    materialize_sample,
    filter_by_keys,
)
from starmill.operators.numbering import assign_surrogate_keys
from starmill.operators.rows import count_by_source, project_rename, union_all
from starmill.operators.versions import current_versions
from starmill.sources.scratch import materialize

# Mappings from business column names to their silver source columns.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "gender",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "sub_cat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
FLAT_COLUMNS = (*FACT_COLUMNS, *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)

# Sort order for assigning surrogate keys.
CUSTOMER_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_ORDER = tuple(PRODUCT_COLUMNS)

# Hot keys beyond this limit still join correctly, but without skew handling.
_MAX_SALTED_KEYS = 10_000


def enrich_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the ERP's birth date and gender to CRM customers."""
    return lookup_skewed(
        customers, demographics, match_key("cst_key"), match_key("cid")
    ).drop("cid")


def enrich_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ERP's country to CRM customers. Customers missing from the ERP get null, not 'n/a'."""
    return lookup_skewed(
        customers, locations, match_key("cst_key"), match_key("cid")
    ).drop("cid")


def enrich_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category, subcategory and maintenance flag to product versions."""
    return lookup_skewed(
        products, categories, match_key("cat_id"), match_key("id")
    ).drop("id")


def described_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return customer dimension rows without surrogate keys. CRM gender takes precedence over ERP gender."""
    return project_rename(
        _merge_customer_sources(customers, demographics, locations), CUSTOMER_COLUMNS
    )


def described_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return product dimension rows without surrogate keys, for current versions only."""
    return project_rename(
        enrich_category(current_versions(products, "prd_end_dt"), categories),
        PRODUCT_COLUMNS,
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension, with one row per CRM customer and combination of matching ERP rows."""
    enriched = described_customers(customers, demographics, locations)
    return assign_surrogate_keys(enriched, CUSTOMER_ORDER, "customer_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension from current product versions and their categories."""
    return assign_surrogate_keys(
        described_products(products, categories), PRODUCT_ORDER, "product_key"
    )


def dim_customers_single(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build a customer dimension with exactly one row per customer, so joins to sales cannot fan out.

    An ERP attribute is used if its known values agree. Otherwise it is left unknown and
    `erp_conflict` is set.
    """
    birthdate = F.col("bdate")
    gender = known("gen")
    country = known("cntry")
    deduped_demographics = demographics.groupBy(match_key("cid").alias("cid")).agg(
        unique_value_or_null(birthdate).alias("bdate"),
        unique_value_or_null(gender).alias("gen"),
        (has_conflicting_values(birthdate) | has_conflicting_values(gender)).alias(
            "person_disputed"
        ),
    )
    deduped_locations = locations.groupBy(match_key("cid").alias("cid")).agg(
        F.coalesce(unique_value_or_null(country), F.lit(UNKNOWN)).alias("cntry"),
        has_conflicting_values(country).alias("place_disputed"),
    )
    has_conflict = F.coalesce(
        F.col("person_disputed") | F.col("place_disputed"), F.lit(False)
    )
    merged = _merge_customer_sources(customers, deduped_demographics, deduped_locations)
    enriched = project_rename(
        merged, {**CUSTOMER_COLUMNS, "erp_conflict": has_conflict}
    )
    return assign_surrogate_keys(enriched, ["customer_id"], "customer_key")


def lookup_product_key(
    sales: DataFrame,
    products: DataFrame,
    key_source: DataFrame | RowSample | None = None,
) -> DataFrame:
    """Left join silver order lines to the current product by product number, regardless of order date."""
    return lookup_skewed(
        sales,
        products,
        match_key("sls_prd_key"),
        match_key("product_number"),
        key_source,
    )


def lookup_customer_key(
    sales: DataFrame,
    customers: DataFrame,
    key_source: DataFrame | RowSample | None = None,
) -> DataFrame:
    """Left join silver order lines to the customer dimension by customer ID."""
    return lookup_skewed(
        sales, customers, F.col("sls_cust_id"), F.col("customer_id"), key_source
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact from all silver order lines. Surrogate keys are null where no dimension row matches.

    `keep` lists additional order line columns to pass through.
    """
    key_mappings = products.select("product_number", "product_key"), customers.select(
        "customer_id", "customer_key"
    )
    joined = _join_dimensions(sales, *key_mappings)
    return project_rename(joined, {**FACT_COLUMNS, **{name: name for name in keep}})


def flat_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sample: RowSample | None = None,
) -> DataFrame:
    """Build the fact with the given dimension columns directly from silver order lines, in two joins instead of four."""
    joined = _join_dimensions(sales, products, customers, sample)
    renamed = joined.withColumnsRenamed(
        {column: name for name, column in FACT_COLUMNS.items()}
    )
    return renamed.select(*(name for name in FLAT_COLUMNS if name in renamed.columns))


def denormalize_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Apply `flat_sales` to all order lines and the full dimensions.

    If both dimensions are large, each line is shuffled for the product join and again, several times wider, for the
    customer join. Broadcasting a bounded set of best sellers lets their lines shuffle once, without product columns.
    """
    sales_join_key = match_key("sls_prd_key")
    product_join_key = match_key("product_number")
    sample = _sample_join_keys(sales, products, customers)
    best_sellers = (
        get_frequent_key_matches(sample, products, sales_join_key, product_join_key)
        if sample
        else None
    )
    if best_sellers is None:
        return flat_sales(sales, products, customers, sample)
    best_seller_keys = F.broadcast(best_sellers.select(product_join_key))
    best_seller_sales = filter_by_keys(sales, sales_join_key, best_seller_keys)
    other_sales = filter_by_keys(sales, sales_join_key, best_seller_keys, among=False)
    flat_dfs = flat_sales(
        best_seller_sales, best_sellers, customers, sample
    ), flat_sales(other_sales, products, customers, sample)
    return union_all(flat_dfs)


def denormalize_sales_subset(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Apply `flat_sales` to a small subset of order lines, prefiltering the dimensions to candidate matches."""
    sales = materialize(sales)
    return flat_sales(
        sales,
        prefilter_matches(
            sales, products, match_key("sls_prd_key"), match_key("product_number")
        ),
        prefilter_matches(sales, customers, F.col("sls_cust_id"), F.col("customer_id")),
    )


def times_copies(
    totals: DataFrame, counted: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Multiply silver order line totals by each key's dimension row count to reproduce the fact's join fan-out.

    `counted` holds a business key shared with `totals` and its row count, `copies`. Unmatched keys get null `copies`.
    """
    joined = lookup(totals.drop("copies"), counted, counted.columns[0])
    return joined.withColumns(
        {name: F.col(name) * F.coalesce("copies", F.lit(1)) for name in measures}
    )


def star_join(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Join an existing fact to both dimensions by surrogate key, keeping all columns.

    If the fact is not materialized, pass the silver `sales` it is built from, to be counted and sampled instead.
    """
    dimensions = {"customer_key": customers, "product_key": products}
    grid_shape = None
    if all(map(is_too_large_to_broadcast, dimensions.values())):
        order_lines = fact if sales is None else sales
        cores = fact.sparkSession.sparkContext.defaultParallelism
        grid_shape = choose_grid_shape(
            order_lines.count(), [customers.count(), products.count()], cores
        )
    if grid_shape is None:
        joined = lookup(
            lookup(fact, customers, "customer_key"), products, "product_key"
        )
    elif sales is None:
        joined = grid_join(
            fact,
            dimensions,
            grid_shape,
            {key: find_hot_keys(fact, F.col(key)) for key in dimensions},
        )
    else:
        joined = grid_join(
            fact,
            dimensions,
            grid_shape,
            _find_hot_surrogate_keys(sales, products, customers),
        )
    return joined.select(
        *dict.fromkeys([*fact.columns, *customers.columns, *products.columns])
    )


def flag_orphans(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add an `is_orphan` flag marking fact rows with a foreign key that is null or missing from its dimension."""
    flagged = flag_known_keys(fact, customers, "customer_key", "has_customer")
    flagged = flag_known_keys(flagged, products, "product_key", "has_product")
    is_matched = F.col("has_customer") & F.col("has_product")
    return flagged.select(*fact.columns, (~is_matched).alias("is_orphan"))


def flag_orphan_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `fact_rows`, the number of fact rows produced, and an `is_orphan` flag to each silver order line.

    Only the few keys that are missing or duplicated in a dimension are joined to the order lines.
    """
    relationships = {
        "product_rows": (
            match_key("sls_prd_key"),
            products.select(match_key("product_number")),
        ),
        "customer_rows": (F.col("sls_cust_id"), customers.select("customer_id")),
    }
    with_counts = sales
    for name, (key, dimension_keys) in relationships.items():
        counts = count_by_source(
            "_key", {"lines": sales.select(key), name: dimension_keys}
        )
        anomalous_keys = materialize(
            counts.filter((F.col("lines") > 0) & (F.col(name) != 1)).drop("lines")
        )
        match_count = F.coalesce(name, key.isNotNull().cast("long"))
        with_counts = (
            lookup(with_counts, anomalous_keys, key == F.col("_key"))
            .withColumn(name, match_count)
            .drop("_key")
        )
    fact_rows = F.greatest("product_rows", F.lit(1)) * F.greatest(
        "customer_rows", F.lit(1)
    )
    return with_counts.select(
        *sales.columns,
        fact_rows.alias("fact_rows"),
        (F.least(*relationships) == 0).alias("is_orphan"),
    )


def _join_dimensions(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sample: RowSample | None = None,
) -> DataFrame:
    """Join order lines to both dimensions, handling skew from best sellers and large accounts."""
    key_source = sample or _sample_join_keys(sales, products, customers) or sales
    # A single product column can replace the product number. Any more would widen the rows in the customer join.
    if len(products.columns) > 2 and not is_too_large_to_broadcast(products):
        return lookup_product_key(
            lookup_customer_key(sales, customers, key_source), products, key_source
        )
    return lookup_customer_key(
        lookup_product_key(sales, products, key_source), customers, key_source
    )


def _sample_join_keys(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> RowSample | None:
    """Return a shared sample of the join keys if `sales` is a batch and both joins will shuffle, otherwise None."""
    if sales.isStreaming or not all(
        map(is_too_large_to_broadcast, (products, customers))
    ):
        return None
    return materialize_sample(sales.select("sls_prd_key", "sls_cust_id"))


def _find_hot_surrogate_keys(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> dict[str, list]:
    """Estimate the fact's hot surrogate keys from the order lines, without building the fact."""
    hot_dimension_rows = {
        "product_key": products.filter(
            match_key("product_number").isin(
                find_hot_keys(sales, match_key("sls_prd_key"))
            )
        ),
        "customer_key": customers.filter(
            F.col("customer_id").isin(find_hot_keys(sales, F.col("sls_cust_id")))
        ),
    }
    return {
        key: [row[key] for row in df.select(key).take(_MAX_SALTED_KEYS)]
        for key, df in hot_dimension_rows.items()
    }


def _merge_customer_sources(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    merged = enrich_location(enrich_demographics(customers, demographics), locations)
    return merged.withColumn("gender", first_known_label("cst_gndr", "gen"))
