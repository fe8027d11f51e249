"""Column expressions shared by the operators and jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value
