"""Monetary cleansing rules. An order line should satisfy amount = quantity x price; all arithmetic is 64-bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_nulls(value: Column | str, default: object = 0) -> Column:
    """Replace nulls with `default`."""
    return F.coalesce(value, F.lit(default))


def repair_sales_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price. If either is null, fall back to the source amount when positive."""
    return F.coalesce(quantity * _absolute_price(price), F.when(amount > 0, amount))


def repair_unit_price(price: Column, quantity: Column) -> Column:
    """Apply the original price rule: keep a positive price and divide any other by the quantity.

    This never makes an invalid price valid, so the arithmetic check still flags those lines.
    Use `derive_unit_price` to recover them.
    """
    return F.when(price > 0, price).otherwise(_divide_by_quantity(price, quantity))


def derive_unit_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Apply the corrected price rule: use the absolute price, or derive a null or zero price from a positive amount."""
    return F.when(price != 0, _absolute_price(price)).when(
        amount > 0, _divide_by_quantity(amount, quantity)
    )


def _absolute_price(price: Column) -> Column:
    return F.abs(price.cast("long"))


def _divide_by_quantity(value: Column, quantity: Column) -> Column:
    """Divide by the quantity, truncating toward zero. Return null if the quantity is null or zero."""
    return F.when(quantity != 0, F.call_function("div", value.cast("long"), quantity))
