"""Forecast each nation's monthly orders.

A single nation's monthly counts are too noisy to estimate seasonality or trend, so both are pooled across
all nations. The forecast is the coming year's total, times the month's seasonal share, times
the nation's share of recent orders. Years are counted back from the start of the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    try_divide,
    when,
)

from cratebook.functions.dates import month_key, calendar_months_between
from cratebook.operators.joins import lookup_join
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, NATION, ORDERS
from cratebook.workspace import materialize

# Half-life of the exponential decay applied to orders when computing a nation's share.
HALF_LIFE_MONTHS = 12
# Trend and seasonality change more slowly, so yearly weights use a longer half-life.
HALF_LIFE_YEARS = 4


def _get_full_years(history: DataFrame) -> DataFrame:
    """Filter ``history`` to complete years, or the latest year if there are none, and add ``year`` and ``weight``."""
    year = floor(col("offset") / 12)
    is_full_or_latest = (year * 12 >= history.agg(F.min("offset")).scalar()) | (
        year == -1
    )
    return history.withColumns(
        {"year": year, "weight": F.pow(2, year / HALF_LIFE_YEARS)}
    ).filter(is_full_or_latest)


def _forecast_annual_total(full_years: DataFrame) -> Column:
    """Return the latest year's order count plus annual growth estimated by weighted least squares."""
    totals = full_years.groupBy("year", "weight").agg(F.sum("orders").alias("orders"))

    def scaled_year_covariance(column: str) -> Column:
        return expr(
            f"sum(weight) * sum(weight * year * {column}) - sum(weight * year) * sum(weight * {column})"
        )

    growth = when(
        count("*") > 1,
        scaled_year_covariance("orders") / scaled_year_covariance("year"),
    ).otherwise(0)
    return totals.agg(greatest(max_by("orders", "year") + growth, lit(0))).scalar()


def _compute_shares(
    history: DataFrame, group_by: Column, weight: Column, output_column: str
) -> DataFrame:
    total = history.agg(F.sum(weight)).scalar()
    return (
        history.groupBy(group_by)
        .agg(F.sum(weight).alias(output_column))
        .withColumn(output_column, try_divide(output_column, total))
    )


def monthly_orders_forecast(
    spark: SparkSession, raw_dir: str, start: str = "2024-07", months: int = 6
) -> DataFrame:
    """Forecast each nation's orders for ``months`` months from ``start``, using only earlier orders.

    The result also includes the actual count and a flat baseline: the mean of the twelve months before ``start``.
    """
    raw = RawLayer(spark, raw_dir)
    start_date = lit(date.fromisoformat(f"{start}-01"))
    offset = col("offset")
    nations = raw.read(NATION).select("n_nationkey")
    customers = raw.current(CUSTOMER, "c_nationkey").toDF("o_custkey", "n_nationkey")
    monthly_counts = materialize(
        lookup_join(
            raw.current(ORDERS, "o_custkey", "o_orderdate").dropna(),
            customers,
            "o_custkey",
            "inner",
        )
        .groupBy(
            "n_nationkey",
            calendar_months_between("o_orderdate", start_date).alias("offset"),
        )
        .agg(count("*").alias("orders"))
        .join(nations, "n_nationkey")
    )
    history = monthly_counts.filter(offset < 0)
    full_years = _get_full_years(history)
    season = pmod(offset, 12).alias("season")
    season_shares = _compute_shares(
        full_years, season, col("orders") * col("weight"), "season_share"
    )
    decayed_orders = col("orders") * F.pow(2, offset / HALF_LIFE_MONTHS)
    nation_shares = _compute_shares(
        history, col("n_nationkey"), decayed_orders, "nation_share"
    )
    baselines = (
        history.filter(offset >= -12)
        .groupBy("n_nationkey")
        .agg((F.sum("orders") / 12).alias("baseline"))
    )

    forecast = (
        _forecast_annual_total(full_years) * col("season_share") * col("nation_share")
    )
    return (
        nations.withColumn("offset", explode(lit(list(range(months)))))
        .select("*", season)
        .join(season_shares, "season", "left")
        .join(nation_shares, "n_nationkey", "left")
        .join(baselines, "n_nationkey", "left")
        .join(monthly_counts, ["n_nationkey", "offset"], "left")
        .select(
            "n_nationkey",
            month_key(add_months(start_date, offset)).alias("o_month"),
            col("orders").alias("actual_orders"),
            col("baseline").alias("baseline_orders"),
            forecast.alias("forecast_orders"),
        )
        .fillna(0)
    )
