"""Expressions for categorical code columns such as statuses, priorities and ship modes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, nullif, trim, upper


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code, converting empty strings to null."""
    return nullif(upper(trim(code)), lit(""))


def count_code(column: str, code: str) -> Column:
    """Count the rows where ``column`` exactly matches ``code``, returning 0 if none do."""
    return count_if(col(column) == code)


def is_returned() -> Column:
    return col("l_returnflag") == "R"
