"""Column expression helpers. They use only built-in Spark functions, so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    value = as_column(value)
    return call_function("div", value - pmod(value, divisor), lit(divisor))
