"""Column expressions. All use only Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a `Column` given either a column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column
