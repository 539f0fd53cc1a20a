"""Column expressions that run inside the JVM.

Arguments are column names or Spark SQL expressions. Longer expressions are written as SQL strings,
which are easier to read and need a single JVM call instead of one per operator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{alias}`") for alias, expr in exprs.items()]
