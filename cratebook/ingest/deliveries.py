"""Load order deliveries with schema drift into a single typed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cratebook import files
from cratebook.files import Files
from cratebook.operators.unions import union_all
from cratebook.sinks.folders import replace_folder
from cratebook.sources.raw import read_parquet
from cratebook.workspace import resolve_output_dir

ORDER_COLUMNS = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "double",
    "o_orderdate": "date",
    "o_orderpriority": "string",
    "o_clerk": "string",
}
# All other columns are required by the orders report.
OPTIONAL_COLUMNS = {"o_clerk"}
DELIVERY_PREFIX = "delivery="


class MissingColumnError(ValueError):
    """Raised when a delivery is missing a column required by the orders report."""


def conform_orders(orders: DataFrame, delivery: int) -> DataFrame:
    """Cast one delivery to the target schema, filling missing optional columns with null."""
    if missing := [
        name
        for name in ORDER_COLUMNS
        if name not in {*orders.columns, *OPTIONAL_COLUMNS}
    ]:
        raise MissingColumnError(f"delivery {delivery} lacks {', '.join(missing)}")
    typed_columns = (
        (col(name) if name in orders.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in ORDER_COLUMNS.items()
    )
    return orders.select(lit(delivery).alias("delivery"), *typed_columns)


def read_order_deliveries(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read each delivery with its own schema, conform it to the target schema and union the results."""
    return union_all(
        conform_orders(read_parquet(spark, path), delivery)
        for delivery, path in paths.items()
    )


def load_order_deliveries(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the order deliveries ``delivery=1``, ``delivery=2``, ... in ``raw_dir`` into ``orders_unified``."""
    paths = {
        int(name.removeprefix(DELIVERY_PREFIX)): files.join(raw_dir, name)
        for name in Files(spark, raw_dir).names(raw_dir)
        if name.startswith(DELIVERY_PREFIX)
    }
    if not paths:
        raise FileNotFoundError(f"no {DELIVERY_PREFIX}N folder in {raw_dir}")
    orders = read_order_deliveries(spark, paths)
    return replace_folder(
        orders, files.join(resolve_output_dir(spark, out_dir), "orders_unified")
    )
