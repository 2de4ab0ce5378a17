"""Dimension lookups that enrich customers, suppliers and orders with nation and region.

Nations and regions are joined without a broadcast hint: Spark broadcasts them automatically based on
file size, and falls back to a shuffle join if they ever exceed the broadcast threshold.
"""

from pyspark.sql import DataFrame

from cratebook.operators.joins import lookup_join
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, NATION, SUPPLIER


def with_nation(df: DataFrame, nation_key: str, nations_df: DataFrame) -> DataFrame:
    """Add ``n_name``, which is null where ``nation_key`` is null or unmatched."""
    return lookup_join(
        df, nations_df.select("n_nationkey", "n_name"), {nation_key: "n_nationkey"}
    )


def with_geography(
    df: DataFrame, nation_key: str, nations_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Add ``n_name`` and ``r_name``. Each is null where a join key it depends on is null or unmatched."""
    with_nation_df = lookup_join(
        df,
        nations_df.select("n_nationkey", "n_name", "n_regionkey"),
        {nation_key: "n_nationkey"},
    )
    return lookup_join(
        with_nation_df,
        regions_df.select("r_regionkey", "r_name"),
        {"n_regionkey": "r_regionkey"},
    )


def get_customer_nations(raw: RawLayer, *columns: str) -> DataFrame:
    """Return ``c_custkey``, ``n_name`` and ``columns`` for each customer's latest record."""
    customers_df = raw.current(CUSTOMER, "c_nationkey", *columns)
    return with_nation(customers_df, "c_nationkey", raw.read(NATION)).drop(
        "c_nationkey"
    )


def get_supplier_nations(raw: RawLayer) -> DataFrame:
    """Return ``s_suppkey`` and ``n_name`` for each supplier's latest record."""
    return with_nation(
        raw.current(SUPPLIER, "s_nationkey"), "s_nationkey", raw.read(NATION)
    ).drop("s_nationkey")
