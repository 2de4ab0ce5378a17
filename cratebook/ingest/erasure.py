"""Erase personal data (PII) that is no longer needed, without affecting any report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from cratebook.functions.dates import timestamp_ntz_literal
from cratebook.operators.joins import lookup_join
from cratebook.operators.unions import union_all
from cratebook.parallel import run_parallel
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sinks.versions import get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, LINEITEM, ORDERS, RawTable
from cratebook.workspace import materialize, resolve_output_dir

# Contact details and free text. No report reads these columns.
PII_COLUMNS = {
    CUSTOMER: ("c_name", "c_address", "c_phone", "c_comment"),
    ORDERS: ("o_comment",),
    LINEITEM: ("l_comment",),
}
ROW_COUNT_COLUMNS = {
    CUSTOMER: "customer_rows",
    ORDERS: "order_rows",
    LINEITEM: "line_rows",
}


class ErasureError(RuntimeError):
    """Raised when a published table still contains PII that should have been erased."""


def erase(df: DataFrame, table: RawTable, keys: DataFrame) -> DataFrame:
    """Return all rows of ``df``, with PII columns set to null where the table's first key column is in ``keys``."""
    flagged = lookup_join(
        df, keys.toDF(table.key[0]).withColumn("_erased", lit(True)), table.key[0]
    )
    redacted_columns = {
        name: when(isnull("_erased"), col(name)) for name in PII_COLUMNS[table]
    }
    return flagged.withColumns(redacted_columns).drop("_erased")


def _compute_erasure_counts(
    table: RawTable, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count written rows and non-null PII values before and after erasure, grouped by the first key column."""
    key = f"{table.key[0]} AS key"
    pii_count = " + ".join(f"int({name} IS NOT NULL)" for name in PII_COLUMNS[table])
    counts = union_all(
        [
            before.selectExpr(key, f"{pii_count} AS before"),
            after.selectExpr(key, f"{pii_count} AS after"),
        ]
    )
    sums = (F.sum(name).alias(name) for name in ("before", "after"))
    return counts.groupBy("key").agg(
        count("after").alias(ROW_COUNT_COLUMNS[table]), *sums
    )


def dormant_customer_erasure(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    dormant_since: str = "2023-01-01",
) -> DataFrame:
    """Write copies of customers, orders and line items with dormant customers' PII erased.

    A customer is dormant if it has no exports or orders on or after ``dormant_since``; undated orders count
    as recent. All rows are written to ``erased_customer``, ``erased_orders`` and ``erased_lineitem``, and
    earlier versions of those tables are expired. The input is not modified. Returns the ``erasure_audit``
    table, which is computed from the written rows and contains no erased values.
    """
    raw, out_dir = RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir)
    tables = raw.read_all(PII_COLUMNS)
    is_recent = coalesce(col("o_orderdate") >= dormant_since, lit(True))
    orders = materialize(
        raw.current(ORDERS, c_custkey=col("o_custkey"), is_recent=is_recent).dropna()
    )
    last_exports = (
        tables[CUSTOMER]
        .groupBy("c_custkey")
        .agg(F.max(CUSTOMER.loaded_at).alias("last_export"))
    )
    customers = last_exports.join(
        orders.filter("is_recent").drop("o_orderkey").distinct(), "c_custkey", "left"
    )
    is_dormant = (col("last_export") < timestamp_ntz_literal(dormant_since)) & isnull(
        "is_recent"
    )
    customers = materialize(customers.select("c_custkey", is_dormant.alias("erased")))
    dormant_customer_keys = customers.filter("erased").select("c_custkey")
    dormant_order_keys = materialize(
        lookup_join(orders, dormant_customer_keys, "c_custkey", "left_semi").select(
            "o_orderkey"
        )
    )

    def erase_and_publish(table: RawTable) -> DataFrame:
        redacted = erase(
            tables[table],
            table,
            dormant_customer_keys if table is CUSTOMER else dormant_order_keys,
        )
        published = get_versioned_table(
            spark, out_dir, schema, f"erased_{table.short_name}"
        ).publish(redacted, keep=1)
        return _compute_erasure_counts(table, tables[table], published)

    customer_counts, *order_counts = run_parallel(spark, erase_and_publish, PII_COLUMNS)
    joined_counts = lookup_join(
        union_all(order_counts), orders, {"key": "o_orderkey"}, "inner"
    )
    agg_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ROW_COUNT_COLUMNS.values()
    ]
    agg_exprs += ["sum(before - after) AS values_cleared", "sum(after) AS values_left"]
    grouped = union_all(
        [customer_counts.withColumnRenamed("key", "c_custkey"), joined_counts]
    ).groupBy("c_custkey")
    audit = customers.join(grouped.agg(*map(expr, agg_exprs)), "c_custkey")
    audit = get_versioned_table(spark, out_dir, schema, "erasure_audit").publish(audit)
    if not audit.filter("erased AND values_left > 0").isEmpty():
        raise ErasureError(f"dormant customers keep values; see {schema}.erasure_audit")
    return audit
