"""Column expression helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this name, even if the name contains dots."""
    return col(quote_identifier(name))


def record(**fields: Column | str) -> Column:
    """Build a struct with the given field names, treating string values as column names."""
    return struct(
        *[(col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    )


def positive_or_null(name: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return when(col(name) > 0, col(name))


def sum_positive(name: str) -> Column:
    """Sum a column's positive values, returning 0 if there are none."""
    return coalesce(F.sum(positive_or_null(name)), lit(0))


def has_text(name: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return col(name).isNotNull() & (col(name) != "")
