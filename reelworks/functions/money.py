"""Monetary expressions. Amounts use decimals so that sums and equality comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts as ``MONEY_TYPE``, returning 0.00 if there are no non-null amounts."""
    return to_money(F.sum(amount))
