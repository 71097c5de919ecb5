"""Repair rules for sales amounts and unit prices (32-bit arithmetic)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is 0 or NULL.

    For 32-bit operands the double quotient is never closer to an integer
    than one ulp, so truncating it is exact.
    """
    return (a / F.nullif(b, F.lit(0))).cast("int")


def repair_amount(sales: Column, qty: Column, price: Column, corrected: bool = False) -> Column:
    """Recompute the line amount as quantity x |price| when it looks wrong.

    The amount is replaced when NULL, not positive, or different from the
    product; an unknown comparison keeps it. With ``corrected`` a zero price
    counts as unknown, so a good amount is not overwritten with 0.
    """
    unit = F.nullif(price, F.lit(0)) if corrected else price
    expected = qty * F.abs(unit)
    return F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected).otherwise(sales)


def repair_price(sales: Column, qty: Column, price: Column, corrected: bool = False) -> Column:
    """Fill a missing unit price.

    As the load rule is written, a NULL or zero price becomes price div quantity,
    which leaves NULL as NULL and 0 as 0 (NULL for a zero or NULL quantity).
    With ``corrected`` the price is |price| when non-zero, else amount div
    quantity when the amount is positive, else NULL.
    """
    if not corrected:
        return F.when(price.isNull() | (price == 0), int_div(price, qty)).otherwise(price)
    from_amount = F.when(sales > 0, int_div(sales, qty))
    return F.when(price.isNotNull() & (price != 0), F.abs(price)).otherwise(from_amount)
