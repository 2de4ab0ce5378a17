"""The denormalized order lines table, used to drill down from the reports."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.functions.dates import delivery_days, month_key
from cratebook.functions.money import net_amount
from cratebook.operators.codebook import Decoder, dictionary_encode
from cratebook.operators.joins import lookup_join
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sinks.versions import KEEP_VERSIONS, get_versioned_table
from cratebook.sources.dimensions import get_supplier_nations, with_geography
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, LINEITEM, NATION, ORDERS, PART, REGION
from cratebook.workspace import resolve_output_dir

ORDER_COLUMNS = (
    "o_month",
    "o_orderpriority",
    "o_custkey",
    "c_mktsegment",
    "customer_nation",
    "customer_region",
)
SUPPLY_COLUMNS = ("l_suppkey", "supplier_nation", "l_partkey", "p_type", "p_container")


def denormalize_lines(raw: RawLayer) -> tuple[DataFrame, Decoder]:
    """Return one encoded row per current line, and a decoder that projects those rows to the table schema.

    Customer, supplier and product strings stay dictionary-encoded until the decoder is applied.
    A null or unmatched join key yields nulls in the columns looked up through it.
    """
    customers = with_geography(
        raw.current(CUSTOMER, "c_nationkey", "c_mktsegment"),
        "c_nationkey",
        raw.read(NATION),
        raw.read(REGION),
    ).withColumnsRenamed({"n_name": "customer_nation", "r_name": "customer_region"})
    customers, decode_customer = dictionary_encode(
        customers, ["c_mktsegment", "customer_nation", "customer_region"], "market"
    )
    orders = raw.current(ORDERS, "o_custkey", "o_orderdate", "o_orderpriority")
    orders = lookup_join(orders, customers, {"o_custkey": "c_custkey"}).withColumn(
        "o_month", month_key("o_orderdate")
    )
    suppliers = get_supplier_nations(raw).withColumnRenamed("n_name", "supplier_nation")
    suppliers, decode_supplier = dictionary_encode(
        suppliers, ["supplier_nation"], "origin"
    )
    parts, decode_part = dictionary_encode(
        raw.current(PART, "p_type", "p_container"), ["p_type", "p_container"], "kind"
    )

    lines = raw.current(
        LINEITEM,
        "l_suppkey",
        "l_partkey",
        net_amount=net_amount(),
        delivery_days=delivery_days(),
    )
    # Join orders last: their columns are the widest, so they should pass through the fewest shuffles.
    lines = lookup_join(lines, suppliers, {"l_suppkey": "s_suppkey"})
    lines = lookup_join(lines, parts, {"l_partkey": "p_partkey"})
    lines = lookup_join(lines, orders, {"l_orderkey": "o_orderkey"})

    def decode(encoded_df: DataFrame) -> DataFrame:
        decoded_df = decode_customer(decode_supplier(decode_part(encoded_df)))
        return decoded_df.select(
            *LINEITEM.key,
            *ORDER_COLUMNS,
            *SUPPLY_COLUMNS,
            "net_amount",
            "delivery_days"
        )

    return lines, decode


def order_lines_wide(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Publish ``order_lines``: lines with order, customer, supplier and product attributes, partitioned by month."""
    table = get_versioned_table(
        spark,
        resolve_output_dir(spark, out_dir),
        schema,
        "order_lines",
        partition_by="o_month",
    )
    lines, decode = denormalize_lines(RawLayer(spark, raw_dir))
    return table.publish(lines, LINEITEM.key, keep_versions, widen=decode)
