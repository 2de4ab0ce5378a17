"""The customers and suppliers reports: account balances by geography."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cratebook.functions.medians import amount_statistics
from cratebook.operators.unions import union_distinct_keys
from cratebook.sources.dimensions import with_geography


def summarise_customers(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute distinct customer counts and balance statistics per region, nation and market segment."""
    accounts_df = with_geography(customers, "c_nationkey", nations, regions)
    group_cols = ["r_name", "n_name", "c_mktsegment"]
    return _summarise_account_balances(
        accounts_df,
        group_cols,
        "c_custkey",
        "c_acctbal",
        count_name="unique_customers_count",
    )


def summarise_suppliers(
    suppliers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute distinct supplier counts and balance statistics per region and nation."""
    accounts_df = with_geography(suppliers, "s_nationkey", nations, regions)
    # Downstream consumers of the mart depend on the misspelled count column name.
    return _summarise_account_balances(
        accounts_df,
        ["r_name", "n_name"],
        "s_suppkey",
        "s_acctbal",
        "unique_supplers_count",
    )


def _summarise_account_balances(
    accounts_df: DataFrame,
    group_cols: list[str],
    key_col: str,
    balance_col: str,
    count_name: str,
) -> DataFrame:
    """Aggregate balances over all rows, including duplicates and superseded versions. ``mean_acctbal`` is a median."""
    uppercase_cols = (col(name).alias(name.upper()) for name in group_cols)
    grouped = union_distinct_keys(
        accounts_df, group_cols, key_col, [balance_col]
    ).groupBy(*uppercase_cols)
    return grouped.agg(
        count(key_col).alias(count_name), *amount_statistics(balance_col, "acctbal")
    )
