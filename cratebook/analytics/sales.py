"""Order revenue by geography and over time, computed from deduplicated orders and customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    year,
)

from cratebook.functions.codes import normalize_code, count_code
from cratebook.functions.dates import month_key, month_start, calendar_months_between
from cratebook.functions.money import from_cents, money_sum, to_decimal_cents
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import top_n_per_group
from cratebook.operators.unions import union_all
from cratebook.operators.versions import as_of_join
from cratebook.plans.orders import STATUS_COUNTS
from cratebook.sources.dimensions import (
    get_customer_nations,
    with_geography,
    with_nation,
)
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, NATION, ORDERS, REGION
from cratebook.workspace import materialize

CUSTOMER_JOIN_KEYS = {"o_custkey": "c_custkey"}


def orders_report_point_in_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report deduplicated orders by the customer's nation as of the order date, with normalized codes.

    Orders that have no date or predate the customer's first export use that first export.
    """
    raw = RawLayer(spark, raw_dir)
    daily_orders = (
        raw.current(
            ORDERS,
            "o_custkey",
            "o_orderdate",
            "o_orderpriority",
            "o_orderstatus",
            "o_totalprice",
        )
        .withColumns(
            {
                name: normalize_code(name)
                for name in ("o_orderpriority", "o_orderstatus")
            }
        )
        .groupBy(col("o_custkey").alias("c_custkey"), "o_orderdate", "o_orderpriority")
        .agg(
            count("*").alias("orders_count"),
            money_sum("o_totalprice").alias("sum_order_price"),
            *(
                count_code("o_orderstatus", status).alias(name)
                for name, status in STATUS_COUNTS.items()
            ),
        )
    )
    enriched_orders = as_of_join(
        daily_orders,
        raw.read(CUSTOMER),
        CUSTOMER.key,
        day="o_orderdate",
        loaded_at=CUSTOMER.loaded_at,
        value="c_nationkey",
        backdate_first=True,
    )
    return (
        with_nation(enriched_orders, "c_nationkey", raw.read(NATION))
        .groupBy(month_key("o_orderdate").alias("o_month"), "n_name", "o_orderpriority")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            money_sum("sum_order_price").alias("sum_order_price"),
            *(F.sum(name).alias(name) for name in STATUS_COUNTS),
        )
    )


def orders_geography_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Roll up orders, distinct buyers and revenue by region, nation and year, with subtotals at every level.

    ``level`` distinguishes subtotal nulls from nulls for an unknown region, nation or year.
    """
    raw = RawLayer(spark, raw_dir)
    # Each customer has one nation, so counting only its first year gives distinct buyers above the year level.
    yearly_orders = (
        raw.current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice")
        .groupBy("o_custkey", year("o_orderdate").alias("order_year"))
        .agg(
            count("*").alias("orders_count"), money_sum("o_totalprice").alias("revenue")
        )
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("o_custkey").orderBy("order_year"))
            == 1,
        )
    )
    customers = raw.current(CUSTOMER, "c_nationkey")
    enriched_orders = yearly_orders.join(
        customers, yearly_orders.o_custkey == customers.c_custkey, "left"
    )
    enriched_orders = with_geography(
        enriched_orders, "c_nationkey", raw.read(NATION), raw.read(REGION)
    )
    # A rollup of empty input returns no grand total, so always add a zero-count placeholder row.
    placeholder_row = spark.sql("SELECT 0L AS orders_count")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END"
    )
    keys = ("r_name", "n_name", "order_year")
    return (
        union_all([enriched_orders, placeholder_row])
        .rollup(*keys)
        .agg(
            level.alias("level"),
            F.sum("orders_count").alias("orders_count"),
            count("o_custkey").alias("buyer_years"),
            count_if(col("is_first") & isnotnull("o_custkey")).alias("first_years"),
            money_sum("revenue").alias("revenue"),
        )
        .filter("orders_count > 0 OR level = 'total'")
        .selectExpr(
            "level",
            *keys,
            "orders_count",
            "if(level = 'year', buyer_years, first_years) buyers",
            "revenue",
        )
    )


def orders_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly revenue per nation with trailing three-month, year-to-date and prior-year metrics.

    Missing months between a nation's first and last order are filled with zeros.
    """
    raw = RawLayer(spark, raw_dir)
    orders = raw.current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice").filter(
        "o_orderdate IS NOT NULL"
    )
    monthly_orders = (
        lookup_join(orders, get_customer_nations(raw), CUSTOMER_JOIN_KEYS)
        .groupBy("n_name", month_start("o_orderdate").alias("month"))
        .agg(
            count("*").alias("orders_count"),
            F.sum(to_decimal_cents("o_totalprice")).alias("cents"),
        )
    )
    nation_window = Window.partitionBy("n_name").orderBy("month")
    ytd_window = Window.partitionBy("n_name", year("month")).orderBy("month")
    # Use integer month offsets: a ``sequence`` of dates drifts when a DST transition skips midnight.
    gap_months = coalesce(
        calendar_months_between(lead("month").over(nation_window), "month") - 1, lit(0)
    )
    gap_filled = (
        monthly_orders.withColumn("quiet_months", gap_months)
        .withColumn("gap", expr("explode(sequence(0, quiet_months))"))
        .withColumn("month", add_months("month", "gap"))
        .withColumns(
            {
                name: expr(f"if(gap = 0, coalesce({name}, 0), 0)")
                for name in ("orders_count", "cents")
            }
        )
    )
    return gap_filled.select(
        "n_name",
        month_key("month").alias("o_month"),
        "orders_count",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(nation_window.rowsBetween(-2, 0))).alias(
            "revenue_3_months"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("revenue_year_to_date"),
        from_cents(lag("cents", 12).over(nation_window)).alias("revenue_prior_year"),
    )


def top_customers_per_nation(
    spark: SparkSession, raw_dir: str, top: int = 10
) -> DataFrame:
    """Rank the ``top`` known customers by revenue in each nation and year, with their revenue share.

    Orders without a date or price are excluded. Ties are broken by the lowest customer key.
    """
    raw = RawLayer(spark, raw_dir)
    yearly_orders = (
        raw.current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice")
        .dropna()
        .groupBy(
            col("o_custkey").alias("c_custkey"), year("o_orderdate").alias("order_year")
        )
        .agg(
            count("*").alias("orders_count"),
            F.sum(to_decimal_cents("o_totalprice")).alias("cents"),
        )
    )
    customer_revenue = materialize(
        yearly_orders.join(get_customer_nations(raw, "c_name"), "c_custkey")
    )
    group_keys = ["n_name", "order_year"]
    top_customers = top_n_per_group(
        customer_revenue, group_keys, [desc("cents"), "c_custkey"], top
    )
    totals = customer_revenue.groupBy(*group_keys).agg(
        from_cents(F.sum("cents")).alias("market_revenue")
    )
    revenue = from_cents("cents")
    return lookup_join(top_customers, totals, group_keys, null_safe=True).select(
        *group_keys,
        "position",
        "c_custkey",
        "c_name",
        "orders_count",
        revenue.alias("revenue"),
        try_divide(revenue, "market_revenue").alias("revenue_share"),
    )
