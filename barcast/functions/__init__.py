"""Column-level functions: price levels, IEEE division, row means and date parsing.

Every function takes and returns ``pyspark.sql.Column`` objects built from Spark's own
expressions, so they run inside whole-stage code generation with no Python per row.
"""

from barcast.functions.arithmetic import ieee_divide, nan_to_null, row_mean
from barcast.functions.dates import coerce_timestamp

__all__ = [
    "coerce_timestamp",
    "ieee_divide",
    "nan_to_null",
    "row_mean",
]
