"""Float arithmetic with the missing-value rules of the feature formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(_c(c), _null_double())


def ieee_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Float division that never fails.

    A nonzero numerator over zero gives +/-infinity by the numerator's sign, zero over
    zero and any null operand give NULL, and otherwise the IEEE quotient. A NaN result
    (for example infinity over infinity) is stored as NULL.
    """
    n, d = _c(num), _c(den)
    by_zero = (
        F.when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(_null_double())
    )
    quotient = nan_to_null(F.try_divide(n.cast("double"), d.cast("double")))
    return F.when(n.isNull() | d.isNull(), _null_double()).when(d == 0, by_zero).otherwise(quotient)


def row_mean(*columns: ColumnOrName) -> Column:
    """Mean across columns of one row, skipping NULLs; NULL when all are NULL."""
    cols = [_c(c) for c in columns]
    total = F.coalesce(cols[0], F.lit(0.0))
    count = cols[0].isNotNull().cast("int")
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
        count = count + c.isNotNull().cast("int")
    return F.when(count > 0, total / count.cast("double"))
