"""Merge the order system's change data capture (CDC) log into a table of current orders.

The table tracks the last applied sequence number per order and keeps deleted orders as tombstones.
Merges are therefore idempotent, and changes can be split across batches or applied out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from cratebook import files
from cratebook.operators.versions import get_latest_records
from cratebook.sinks.buckets import BucketedTable
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import ORDER_CHANGES, ORDERS
from cratebook.workspace import resolve_output_dir

# Maps each order column to its source column in the change log.
CHANGE_COLUMN_MAP = {
    "o_custkey": "ch_custkey",
    "o_orderstatus": "ch_orderstatus",
    "o_totalprice": "ch_totalprice",
    "o_orderdate": "ch_orderdate",
    "o_orderpriority": "ch_orderpriority",
}
STORED_COLUMNS = """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate date,
    o_orderpriority string, in_snapshot boolean, last_seq bigint, deleted boolean"""


class CurrentOrders:
    """The current-state orders table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BucketedTable(spark, path, STORED_COLUMNS, key="o_orderkey")

    def exists(self) -> bool:
        return self._table.exists()

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot with one row per order."""
        metadata_exprs = (
            "true AS in_snapshot",
            "bigint(NULL) AS last_seq",
            "false AS deleted",
        )
        self._table.create(
            snapshot.selectExpr("o_orderkey", *CHANGE_COLUMN_MAP, *metadata_exprs)
        )

    def merge(self, changes: DataFrame) -> None:
        latest = get_latest_records(
            changes,
            ["ch_orderkey"],
            "ch_seq",
            ["ch_seq", "ch_op", *CHANGE_COLUMN_MAP.values()],
        )
        self._table.merge(
            latest.withColumnRenamed("ch_orderkey", "o_orderkey"), _apply_changes
        )

    def read(self) -> DataFrame:
        """Return the non-deleted orders with their ``origin``: kept, updated or inserted."""
        origin = (
            when(isnull("last_seq"), "kept")
            .when(col("in_snapshot"), "updated")
            .otherwise("inserted")
        )
        return (
            self._table.read()
            .filter("NOT deleted")
            .select("o_orderkey", *CHANGE_COLUMN_MAP, origin.alias("origin"))
        )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    is_newer = "ch_seq IS NOT NULL AND (last_seq IS NULL OR ch_seq > last_seq)"
    new_values = {**CHANGE_COLUMN_MAP, "last_seq": "ch_seq", "deleted": "ch_op = 'D'"}
    return stored.join(changes, "o_orderkey", "full").selectExpr(
        "o_orderkey",
        "coalesce(in_snapshot, false) AS in_snapshot",
        *(
            f"if({is_newer}, {value}, {name}) AS {name}"
            for name, value in new_values.items()
        ),
    )


def orders_change_merge(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into ``orders_current``, initializing it from raw orders if needed.

    For each order, the change with the highest sequence number takes precedence, regardless of
    timestamps. Returns the non-deleted orders.
    """
    raw = RawLayer(spark, raw_dir)
    orders = CurrentOrders(
        spark, files.join(resolve_output_dir(spark, out_dir), "orders_current")
    )
    if not orders.exists():
        orders.start_from(raw.current(ORDERS, *CHANGE_COLUMN_MAP))
    orders.merge(raw.read(ORDER_CHANGES))
    return orders.read()
