"""Audits of how cleaning and joins changed the data, and of mismatches between sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions import dates, identifiers
from starmill.functions.aggregates import total
from starmill.functions.codes import UNKNOWN
from starmill.functions.text import match_key
from starmill.operators.groups import aggregate_small_groups
from starmill.operators.joins import lookup, lookup_skewed_by
from starmill.operators.quantiles import cumulate_counts, value_at_percentile
from starmill.operators.rows import count_by_source, drop_null_keys, union_all
from starmill.operators.versions import current_versions
from starmill.plans.layers import Layers
from starmill.plans.silver import rebuild_end_dates, sales_repairs
from starmill.sources.scratch import materialize


def reconcile_sales_layers(
    raw_sales: DataFrame, sales: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare row counts and amounts across layers by order month, with the effects of repairs and join fan-out."""

    def aggregate_by_month(
        df: DataFrame, date_col: Column | str, **measures: Column
    ) -> DataFrame:
        grouped = df.groupBy(dates.month_start(date_col).alias("order_month"))
        return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))

    raw_order_date = dates.parse_int_date("sls_order_dt")
    layer_totals = union_all(
        [
            aggregate_by_month(
                raw_sales,
                raw_order_date,
                line_count=F.count("*"),
                raw_amount=F.sum("sls_sales"),
            ),
            aggregate_by_month(sales, "sls_order_dt", clean_amount=F.sum("sls_sales")),
            aggregate_by_month(
                fact,
                "order_date",
                fact_rows=F.count("*"),
                fact_amount=F.sum("sales_amount"),
            ),
        ]
    )
    monthly = layer_totals.groupBy("order_month").agg(
        *(total(name).alias(name) for name in layer_totals.columns[1:])
    )
    return monthly.withColumns(
        {
            "repair_effect": F.col("clean_amount") - F.col("raw_amount"),
            "join_effect": F.col("fact_amount") - F.col("clean_amount"),
        }
    )


def cleansing_rule_counts(layers: Layers) -> DataFrame:
    """Count the raw rows read and affected by each drop or repair rule, scanning each feed once."""

    def count_changed(name: str, cleaned: Column) -> Column:
        return F.count_if(~F.col(name).eqNullSafe(cleaned))

    def count_nullified(name: str, cleaned: Column) -> Column:
        return F.count_if(F.isnotnull(name) & cleaned.isNull())

    def count_by_rule(raw_df: DataFrame, **rules: Column) -> DataFrame:
        counts = raw_df.agg(
            F.count("*").alias("rows_read"),
            *(count.alias(name) for name, count in rules.items()),
        )
        return counts.unpivot("rows_read", list(rules), "rule_name", "rows_affected")

    repairs = sales_repairs()
    rule_counts = [
        count_by_rule(
            layers.raw(schemas.CUSTOMERS),
            customer_null_id=F.count_if(F.isnull("cst_id")),
            customer_superseded=F.count("cst_id") - F.count_distinct("cst_id"),
        ),
        count_by_rule(
            rebuild_end_dates(layers.raw(schemas.PRODUCTS), "rebuilt_end"),
            cost_defaulted=F.count_if(F.isnull("prd_cost")),
            end_date_changed=count_changed(
                "rebuilt_end", dates.timestamp_to_date(F.col("prd_end_dt"))
            ),
        ),
        count_by_rule(
            layers.raw(schemas.SALES),
            order_date_cleared=count_nullified("sls_order_dt", repairs["sls_order_dt"]),
            ship_date_cleared=count_nullified("sls_ship_dt", repairs["sls_ship_dt"]),
            due_date_cleared=count_nullified("sls_due_dt", repairs["sls_due_dt"]),
            amount_changed=count_changed("sls_sales", repairs["sls_sales"]),
            price_changed=count_changed("sls_price", repairs["sls_price"]),
        ),
        count_by_rule(
            layers.raw(schemas.DEMOGRAPHICS),
            demographic_id_changed=count_changed(
                "cid", identifiers.strip_key_prefix(F.col("cid"))
            ),
            birthdate_cleared=count_nullified(
                "bdate", dates.null_future_dates(F.col("bdate"), layers.as_of)
            ),
        ),
        count_by_rule(
            layers.raw(schemas.LOCATIONS),
            location_id_changed=count_changed(
                "cid", identifiers.strip_key_separator("cid")
            ),
        ),
    ]
    return union_all(rule_counts).select("rule_name", "rows_read", "rows_affected")


def source_coverage(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return customer numbers that do not appear exactly once in the CRM and in each of the two ERP tables."""
    sources = {
        "crm_rows": customers.select(match_key("cst_key")),
        "demographic_rows": demographics.select(match_key("cid")),
        "location_rows": locations.select(match_key("cid")),
    }
    finding = (
        F.when(F.col("crm_rows") == 0, "erp_only")
        .when(F.greatest(*sources) > 1, "repeated")
        .when(F.least(*sources) == 0, "incomplete")
    )
    return _find_source_mismatches("customer_number", sources, finding)


def check_category_links(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return category codes that are missing from the category table, duplicated, or unused by current products."""
    sources = {
        "current_products": current_versions(products, "prd_end_dt").select(
            match_key("cat_id")
        ),
        "category_rows": categories.select(match_key("id")),
    }
    finding = (
        F.when(F.col("category_rows") == 0, "missing")
        .when(F.col("category_rows") > 1, "repeated")
        .when(F.col("current_products") == 0, "unused")
    )
    return _find_source_mismatches("category_id", sources, finding)


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return customers whose CRM gender overrides a different ERP gender, with conflicting and agreeing row counts."""
    erp_counts = demographics.groupBy(match_key("cid").alias("number")).agg(
        F.count_if(F.col("gen") == "Female").alias("female"),
        F.count_if(F.col("gen") == "Male").alias("male"),
    )
    crm_with_gender = customers.filter(F.col("cst_gndr") != UNKNOWN).withColumn(
        "number", match_key("cst_key")
    )
    is_female = F.col("cst_gndr") == "Female"
    compared = lookup(crm_with_gender, erp_counts, "number", "inner").select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_gndr").alias("crm_gender"),
        F.when(is_female, "Male").otherwise("Female").alias("erp_gender"),
        F.when(is_female, F.col("male"))
        .otherwise(F.col("female"))
        .alias("conflicting_rows"),
        F.when(is_female, F.col("female"))
        .otherwise(F.col("male"))
        .alias("agreeing_rows"),
    )
    return compared.filter(F.col("conflicting_rows") > 0)


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate raw order lines and the excess revenue they add, using repaired amounts."""
    counts = aggregate_small_groups(
        raw_sales, raw_sales.columns, F.count("*").alias("copies")
    )
    duplicates = counts.filter(F.col("copies") > 1)
    return duplicates.withColumn(
        "excess_amount", (F.col("copies") - 1) * sales_repairs()["sls_sales"]
    )


def price_outliers(sales: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Return order lines priced more than `factor` times above or below the product's exact median for the year.

    This catches mistyped prices that pass the arithmetic check because the amount matches.
    """
    group_cols = ["product_number", "order_year"]
    lines = (
        drop_null_keys(sales, ["sls_prd_key", "sls_order_dt"])
        .filter(F.col("sls_price") > 0)
        .select(
            F.col("sls_ord_num").alias("order_number"),
            match_key("sls_prd_key").alias("product_number"),
            F.col("sls_order_dt").alias("order_date"),
            F.year("sls_order_dt").alias("order_year"),
            F.col("sls_price").alias("price"),
        )
    )

    def is_outlier(column: str) -> Column:
        return (F.col(column) > F.col("median_price") * factor) | (
            F.col(column) * factor < F.col("median_price")
        )

    outlier_groups = (
        cumulate_counts(
            lines.groupBy(*group_cols, "price").count(), group_cols, "price"
        )
        .filter(F.col("rows_in_group") >= min_lines)
        .groupBy(*group_cols)
        .agg(
            value_at_percentile("price", 50).alias("median_price"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .filter(is_outlier("lowest") | is_outlier("highest"))
    )
    outliers = lookup(lines, materialize(outlier_groups), group_cols, "inner").filter(
        is_outlier("price")
    )
    return outliers.select(
        "order_number", "product_number", "order_date", "price", "median_price"
    )


def count_star_links(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows and `linked_rows` per star schema table: referenced dimension rows, or facts matching both dimensions.

    The fact table is read once. Each fact row emits one entry for its own count and one per dimension key.
    """
    dimensions = {
        "dim_customers": ("customer_key", customers),
        "dim_products": ("product_key", products),
    }

    def make_entry(
        table: str, key: Column, row_count: int, is_linked: Column | bool
    ) -> Column:
        values = {
            "table_name": table,
            "key": key.cast("long"),
            "rows": row_count,
            "is_linked": is_linked,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    dim_entries = []
    key_refs = []
    has_both = F.lit(True)
    joined = fact
    for table, (key, dimension) in dimensions.items():
        joined = lookup_skewed_by(
            joined,
            dimension.select(key, F.lit(True).alias(f"found_{key}")).distinct(),
            key,
            fact,
        )
        has_both &= F.isnotnull(f"found_{key}")
        key_refs.append(make_entry(table, F.col(key), 0, F.isnotnull(key)))
        dim_entries.append(
            dimension.select(make_entry(table, F.col(key), 1, False).alias("entry"))
        )
    lines = joined.select(
        F.explode(
            F.array(*key_refs, make_entry("fact_sales", has_both, 1, has_both))
        ).alias("entry")
    )
    zero_entries = F.array(
        *(
            make_entry(table, F.lit(None), 0, False)
            for table in (*dimensions, "fact_sales")
        )
    )
    placeholders = fact.sparkSession.range(1, numPartitions=1).select(
        F.explode(zero_entries).alias("entry")
    )

    by_key = (
        union_all([lines, *dim_entries, placeholders])
        .select("entry.*")
        .groupBy("table_name", "key")
    )
    by_key = by_key.agg(
        F.sum("rows").alias("rows"), F.bool_or("is_linked").alias("is_linked")
    )
    linked_rows = total(F.when(F.col("is_linked"), F.col("rows")))
    return by_key.groupBy("table_name").agg(
        total("rows").alias("row_count"), linked_rows.alias("linked_rows")
    )


def _find_source_mismatches(
    key: str, sources: Mapping[str, DataFrame], finding: Column
) -> DataFrame:
    return (
        count_by_source(key, sources)
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )
