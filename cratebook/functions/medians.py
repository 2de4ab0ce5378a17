"""Median aggregates. Reports use the lower of the two middle values, without interpolation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, percentile_approx

SKETCH_ACCURACY = 10_000


def sketched_median(value: Column | str) -> Column:
    """Return the approximate median: exact below 5,000 values, otherwise with a rank error of up to n / 10,000.

    The sketch is built before the shuffle and stays small, so skewed groups cost no more than others.
    """
    return percentile_approx(value, 0.5, SKETCH_ACCURACY)


def amount_statistics(column: str, suffix: str) -> list[Column]:
    """Return average, median, min and max aggregates for ``column``. Note that ``mean_<suffix>`` is the median."""
    agg_funcs = {"avg": avg, "mean": sketched_median, "min": F.min, "max": F.max}
    return [
        agg_func(column).alias(f"{prefix}_{suffix}")
        for prefix, agg_func in agg_funcs.items()
    ]
