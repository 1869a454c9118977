"""Raw and cleaned table schemas for the six source feeds."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
LOCATIONS = "erp_loc_a101"
DEMOGRAPHICS = "erp_cust_az12"
CATEGORIES = "erp_px_cat_g1v2"

MAX_TEXT_LENGTH = 50
LOAD_TIME = "dwh_create_date"
DELIVERED_AT = "delivered_at"

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def table(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by nullable `columns`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Raw tables in load order. Column order matches the field order of the CSV exports.
RAW_SCHEMAS = {
    CUSTOMERS: table(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: table(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: table(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    LOCATIONS: table(cid=TEXT, cntry=TEXT),
    DEMOGRAPHICS: table(cid=TEXT, bdate=DATE, gen=TEXT),
    CATEGORIES: table(id=TEXT, cat=TEXT, sub_cat=TEXT, maintenance=TEXT),
}

# Cleaned tables in load order, excluding the load timestamp column of the stored tables.
CLEAN_SCHEMAS = {
    CUSTOMERS: RAW_SCHEMAS[CUSTOMERS],
    PRODUCTS: table(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: table(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
    DEMOGRAPHICS: RAW_SCHEMAS[DEMOGRAPHICS],
    LOCATIONS: RAW_SCHEMAS[LOCATIONS],
    CATEGORIES: RAW_SCHEMAS[CATEGORIES],
}

# Incremental deliveries of the CRM feeds: the feed's columns plus the source file's arrival timestamp.
DELIVERY_TABLES = {
    CUSTOMERS: "crm_cust_delta",
    PRODUCTS: "crm_prd_delta",
    SALES: "crm_sales_delta",
}
DELIVERY_SCHEMAS = {
    feed: table(*RAW_SCHEMAS[feed], delivered_at=TIMESTAMP) for feed in DELIVERY_TABLES
}

# An archived CSV export, one row per line of text.
EXPORT_TABLE = "export_lines"
EXPORT_SCHEMA = table(feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT)

# CSV lines that fail schema validation.
REJECTED_LINES_SCHEMA = table(feed=TEXT, file_name=TEXT, line_text=TEXT, reason=TEXT)
