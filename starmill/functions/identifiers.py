"""Normalize CRM and ERP identifiers into common join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_CODE_LENGTH = 5
CUSTOMER_NUMBER_LENGTH = 10
ERP_PREFIX_LENGTH = 3


def split_product_key(key: Column | str) -> tuple[Column, Column]:
    """The category id and the product number in a key: 'SH-TN-TE-13' gives 'SH_TN' and 'TE-13'."""
    category_code = F.substring(key, 1, CATEGORY_CODE_LENGTH)
    return F.replace(category_code, F.lit("-"), F.lit("_")), F.substr(
        key, F.lit(CATEGORY_CODE_LENGTH + 2)
    )


def strip_key_prefix(
    key: Column, width: int = CUSTOMER_NUMBER_LENGTH, prefix: int = ERP_PREFIX_LENGTH
) -> Column:
    """Trim a key longer than `width` and drop its first `prefix` characters. Other keys are unchanged."""
    return F.when(
        F.length(F.rtrim(key)) > width, F.substr(F.trim(key), F.lit(prefix + 1))
    ).otherwise(key)


def strip_key_separator(key: Column | str, separator: str = "-") -> Column:
    """Remove every separator from a key."""
    return F.replace(key, F.lit(separator))
