"""Money arithmetic.

Revenue is quantity times the sale's own price, with no tax, discount or
currency. Sums of doubles depend on the order in which partitions meet, so
amounts are carried as exact decimals and turned into a double only at the
end: the same input gives the same revenue whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places of a price kept exactly. Prices are whole cents in practice;
# six places keep sub-cent prices exact as well.
MONEY_SCALE = 6

# Precision of an amount and of every sum of amounts.
MONEY_PRECISION = 38


def money_type(scale: int = MONEY_SCALE) -> DecimalType:
    return DecimalType(MONEY_PRECISION, scale)


def money(price: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A double price as an exact decimal (its shortest decimal text)."""
    col = F.col(price) if isinstance(price, str) else price
    return col.cast(money_type(scale))


def line_amount(quantity: Column | str, price: Column | str,
                scale: int = MONEY_SCALE) -> Column:
    """Exact revenue of one line: quantity times price."""
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return (qty.cast("bigint").cast(DecimalType(19, 0)) * money(price, scale)).cast(money_type(scale))


def to_revenue(amount: Column | str) -> Column:
    """An exact amount as the double the result tables hold."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast("double")
