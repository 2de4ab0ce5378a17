"""The five report jobs. Each writes a sorted Parquet folder and publishes it as a typed table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratebook import files
from cratebook.files import Files
from cratebook.plans.balances import summarise_customers, summarise_suppliers
from cratebook.plans.lineitems import summarise_lines
from cratebook.plans.orders import summarise_orders
from cratebook.plans.parts import summarise_parts
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sinks.folders import STAGING_DIR, move_to_backup, write_new
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    RawTable,
)
from cratebook.workspace import resolve_output_dir, generate_unique_name

logger = logging.getLogger(__name__)

MAX_FILES = 4


@dataclass(frozen=True)
class Mart:
    """A data mart definition: its query, its input tables, and the schema and sort order that consumers rely on."""

    name: str
    plan: Callable[..., DataFrame]
    inputs: tuple[RawTable, ...]
    columns: str
    sort_by: tuple[str, ...]
    count_column: str

    @property
    def row_type(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def folder(self, out_dir: str) -> str:
        return files.join(out_dir, f"{self.name}_report")

    def report(self, raw: RawLayer) -> DataFrame:
        """Build the report with the declared column order and types."""
        return self.plan(*raw.read_all(self.inputs).values()).to(self.row_type)

    def in_file_order(
        self, df: DataFrame, max_files: int | None = MAX_FILES
    ) -> DataFrame:
        """Sort ``df`` into at most ``max_files`` range partitions.

        Each file is written by one task, so disable the limit (0 or None) for a report of many gigabytes and
        let Spark size the partitions. Coalescing after a sort would not work, as it merges non-adjacent ranges.
        """
        if not max_files:
            return df.orderBy(*self.sort_by)
        return df.repartitionByRange(max_files, *self.sort_by).sortWithinPartitions(
            *self.sort_by
        )

    def publish(
        self,
        raw: RawLayer,
        out_dir: str,
        schema: str = MART_SCHEMA,
        max_files: int | None = MAX_FILES,
    ) -> DataFrame:
        """Overwrite the report's folder, point its table at that folder and return the table.

        If this fails at any step, the table holds either all old or all new rows: it never points at a folder
        that is being moved or written. The rows are staged before sorting, because a sort samples its input
        and would otherwise read and aggregate the report's last shuffle twice.
        """
        spark, folder = raw.spark, self.folder(out_dir)
        fs = Files(spark, folder)
        staging_path = files.join(
            out_dir, STAGING_DIR, self.name, generate_unique_name()
        )
        write_new(self.report(raw), staging_path)
        if fs.exists(folder):
            ExternalTable(spark, schema, self.name).serve(staging_path, self.row_type)
            move_to_backup(spark, folder)
        staged_df = spark.read.schema(self.row_type).parquet(staging_path)
        write_new(self.in_file_order(staged_df, max_files), folder)
        published_df = self.declare(spark, out_dir, schema)
        fs.remove(staging_path)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "published %s.%s: %d rows in %s",
                schema,
                self.name,
                published_df.count(),
                folder,
            )
        return published_df

    def declare(
        self, spark: SparkSession, out_dir: str, schema: str = MART_SCHEMA
    ) -> DataFrame:
        """Register the report's existing folder as an external table and return the table."""
        table = ExternalTable(spark, schema, self.name)
        table.serve(self.folder(out_dir), self.row_type)
        return table.read()


LINEITEMS_MART = Mart(
    "lineitems",
    summarise_lines,
    inputs=(LINEITEM,),
    columns="""L_ORDERKEY bigint, count bigint, sum_extendprice double, mean_discount double, mean_tax double,
        delivery_days double, A_return_flags bigint, R_return_flags bigint, N_return_flags bigint""",
    sort_by=("L_ORDERKEY",),
    count_column="count",
)
ORDERS_MART = Mart(
    "orders",
    summarise_orders,
    inputs=(ORDERS, CUSTOMER, NATION),
    columns="""O_MONTH string, N_NAME string, O_ORDERPRIORITY string, orders_count bigint, avg_order_price double,
        sum_order_price double, min_order_price double, max_order_price double, f_order_status bigint,
        o_order_status bigint, p_order_status bigint""",
    sort_by=("N_NAME", "O_ORDERPRIORITY", "O_MONTH"),
    count_column="orders_count",
)
CUSTOMERS_MART = Mart(
    "customers",
    summarise_customers,
    inputs=(CUSTOMER, NATION, REGION),
    columns="""R_NAME string, N_NAME string, C_MKTSEGMENT string, unique_customers_count bigint, avg_acctbal double,
        mean_acctbal double, min_acctbal double, max_acctbal double""",
    sort_by=("N_NAME", "C_MKTSEGMENT", "R_NAME"),
    count_column="unique_customers_count",
)
SUPPLIERS_MART = Mart(
    "suppliers",
    summarise_suppliers,
    inputs=(SUPPLIER, NATION, REGION),
    columns="""R_NAME string, N_NAME string, unique_supplers_count bigint, avg_acctbal double, mean_acctbal double,
        min_acctbal double, max_acctbal double""",
    sort_by=("N_NAME", "R_NAME"),
    count_column="unique_supplers_count",
)
PARTS_MART = Mart(
    "parts",
    summarise_parts,
    inputs=(PARTSUPP, PART, SUPPLIER, NATION),
    columns="""N_NAME string, P_TYPE string, P_CONTAINER string, parts_count bigint, avg_retailprice double,
        size bigint, mean_retailprice double, min_retailprice double, max_retailprice double, avg_supplycost double,
        mean_supplycost double, min_supplycost double, max_supplycost double""",
    sort_by=("N_NAME", "P_TYPE", "P_CONTAINER"),
    count_column="parts_count",
)
MARTS = (LINEITEMS_MART, ORDERS_MART, CUSTOMERS_MART, SUPPLIERS_MART, PARTS_MART)


def lineitems_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Summarise line items by order and publish the table ``lineitems``."""
    return LINEITEMS_MART.publish(
        RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir), schema, max_files
    )


def orders_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Summarise orders by month, customer nation and priority and publish the table ``orders``."""
    return ORDERS_MART.publish(
        RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir), schema, max_files
    )


def customers_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Summarise customer balances by region, nation and segment and publish the table ``customers``."""
    return CUSTOMERS_MART.publish(
        RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir), schema, max_files
    )


def suppliers_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Summarise supplier balances by region and nation and publish the table ``suppliers``."""
    return SUPPLIERS_MART.publish(
        RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir), schema, max_files
    )


def parts_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Summarise supplied parts by supplier nation, type and container and publish the table ``parts``."""
    return PARTS_MART.publish(
        RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir), schema, max_files
    )
