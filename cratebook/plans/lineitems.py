"""The line items report: one row per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from cratebook.functions.codes import count_code
from cratebook.functions.dates import delivery_days
from cratebook.functions.medians import sketched_median
from cratebook.functions.money import money_sum

# A = accepted, R = returned, N = neither.
RETURN_FLAGS = ("A", "R", "N")


def lineitem_aggregates() -> list[Column]:
    """Return the aggregate expressions for the line items report. ``mean_discount`` is a median."""
    return [
        count("l_orderkey").alias("count"),
        money_sum("l_extendedprice").alias("sum_extendprice"),
        sketched_median("l_discount").alias("mean_discount"),
        avg("l_tax").alias("mean_tax"),
        avg(delivery_days()).alias("delivery_days"),
        *(
            count_code("l_returnflag", flag).alias(f"{flag}_return_flags")
            for flag in RETURN_FLAGS
        ),
    ]


def summarise_lines(lines: DataFrame) -> DataFrame:
    """Aggregate line item value, discount, tax, delivery time and return flags per order.

    All rows are counted, including duplicates and superseded versions. Rows with a null order key form
    one group, whose ``count`` is 0.
    """
    return (
        lines.groupBy("l_orderkey")
        .agg(*lineitem_aggregates())
        .withColumnRenamed("l_orderkey", "L_ORDERKEY")
    )
