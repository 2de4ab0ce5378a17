"""An incrementally loaded star schema of order lines.

A dimension member's surrogate key never changes. A late-arriving member, referenced by facts before its
source row lands, is ``inferred`` with null attributes and becomes ``completed`` once the row arrives.
Facts with a null source key map to the ``unknown`` member, key 0. All other members are ``known``.

Only keys go through the joins with orders and dimensions. A line's measures and dates are shuffled once,
from the raw table to the task that writes its fact row.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, struct

from cratebook import files
from cratebook.functions.dates import timestamp_ntz_literal
from cratebook.functions.money import money_sum_or_zero
from cratebook.operators.bloom import bloom_filter_rows
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import row_number, sliced_window
from cratebook.operators.unions import union_all
from cratebook.operators.versions import get_latest_records
from cratebook.parallel import run_parallel
from cratebook.sinks.buckets import (
    BUCKET_COLUMN,
    BucketedTable,
    key_bucket,
    assign_write_task,
)
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sinks.versions import get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PART,
    SUPPLIER,
    RawTable,
)
from cratebook.workspace import materialize, materialize_all, resolve_output_dir

# Maps each dimension's raw table to the foreign key that references it from a line or its order.
DIMENSIONS = {CUSTOMER: "o_custkey", SUPPLIER: "l_suppkey", PART: "l_partkey"}
LINE_VALUE_COLUMNS = (
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_shipdate",
    "l_commitdate",
    "l_receiptdate",
)
SURROGATE_KEYS = ("customer_key", "supplier_key", "part_key")
LINE_DIMENSION_KEYS = (*SURROGATE_KEYS, "o_orderdate")
FACT_SCHEMA = """l_orderkey bigint, l_linenumber int, customer_key bigint, supplier_key bigint, part_key bigint,
    l_quantity double, l_extendedprice double, l_discount double, l_tax double, o_orderdate date, l_shipdate date,
    l_commitdate date, l_receiptdate date"""
DIMENSION_MEMBER_COLUMNS = ("surrogate_key", "source_key", "first_load", "state")
LINES_PER_TASK = 500_000
# An order's lines are written in chunks of this size, so only very large orders are split across tasks.
LINES_PER_RUN = 1_000
# Lines with more raw versions than this are deduplicated before repartitioning, to avoid skewing one task.
MAX_VERSIONS_PER_LINE = 1_000


@dataclass(frozen=True)
class StarSchema:
    """The tables ``fact_lines``, ``dim_customer``, ``dim_supplier`` and ``dim_part`` in ``schema``."""

    spark: SparkSession
    out_dir: str
    schema: str

    @property
    def facts(self) -> BucketedTable:
        folder = files.join(self.out_dir, "fact_lines")
        return BucketedTable(
            self.spark, folder, FACT_SCHEMA, "l_orderkey", clustered=True
        )

    def load(self, raw: RawLayer, load_number: int, since: str | None = None) -> None:
        """Upsert the orders with a header or line loaded at or after ``since``, or all orders if it is unset.

        The load is idempotent. Dimensions are written before facts to preserve referential integrity.
        """
        lines, orders = _read_incremental_rows(raw, since)
        line_keys, headers, skewed_keys = _extract_source_keys(lines, orders)

        def load_dimension(table: RawTable) -> DataFrame:
            return self._load_members(
                raw, table, headers if table == CUSTOMER else line_keys, load_number
            )

        dimensions = dict(
            zip(
                DIMENSIONS,
                run_parallel(self.spark, load_dimension, DIMENSIONS),
                strict=True,
            )
        )

        def upsert_batch(
            existing_facts: DataFrame, incoming_headers: DataFrame
        ) -> DataFrame:
            dimension_keys = _resolve_dimension_keys(
                line_keys, incoming_headers, dimensions
            )
            return _upsert_fact_lines(
                existing_facts,
                _select_line_values(lines, skewed_keys),
                dimension_keys,
                _count_lines_per_bucket(existing_facts, incoming_headers),
            )

        if self.facts.exists():
            self.facts.merge(headers, upsert_batch)
        else:
            empty_facts = self.spark.range(0).to(self.facts.schema).drop(BUCKET_COLUMN)
            self.facts.create(upsert_batch(empty_facts, headers))
        self._table("fact_lines").recreate(
            self.facts.folder, self.facts.schema, partition_by=BUCKET_COLUMN
        )

    def members_with_facts(self) -> DataFrame:
        """Return every member of every dimension, with the count and gross value of its fact rows."""

        def summarize_dimension(name: str) -> DataFrame:
            by_member = (
                self._table("fact_lines")
                .read()
                .groupBy(col(f"{name}_key").alias("surrogate_key"))
            )
            totals = by_member.agg(
                count("*").alias("fact_lines"),
                money_sum_or_zero("l_extendedprice").alias("gross_value"),
            )
            members = (
                self._table(f"dim_{name}").read().join(totals, "surrogate_key", "left")
            )
            return members.select(
                lit(name).alias("dimension"),
                *DIMENSION_MEMBER_COLUMNS,
                "fact_lines",
                "gross_value",
            )

        return union_all(
            summarize_dimension(table.short_name) for table in DIMENSIONS
        ).fillna(0, ["fact_lines", "gross_value"])

    def _load_members(
        self, raw: RawLayer, table: RawTable, facts: DataFrame, load_number: int
    ) -> DataFrame:
        versioned_table = get_versioned_table(
            self.spark, self.out_dir, self.schema, f"dim_{table.short_name}"
        )
        if served_version := versioned_table.served():
            existing_members = versioned_table.read(served_version).select(
                *DIMENSION_MEMBER_COLUMNS
            )
        else:
            existing_members = (
                self.spark.range(1)
                .selectExpr("id", "bigint(NULL)", f"{load_number:d}", "'unknown'")
                .toDF(*DIMENSION_MEMBER_COLUMNS)
            )
        attributes = [name for name in raw.read(table).columns if name not in table.key]
        source_df = raw.current(table, *attributes).withColumnRenamed(
            *table.key, "source_key"
        )

        source_keys = (
            source_df.select("source_key")
            .union(facts.select(DIMENSIONS[table]))
            .dropna()
            .distinct()
        )
        new_keys = sliced_window(
            source_keys.join(existing_members, "source_key", "left_anti"),
            [],
            ["source_key"],
            place=row_number(),
        )
        surrogate_key = existing_members.agg(F.max("surrogate_key")).scalar() + col(
            "place"
        )
        new_members = new_keys.select(
            "source_key",
            surrogate_key.alias("surrogate_key"),
            lit(load_number).alias("first_load"),
        )
        state = expr(
            f"""CASE WHEN source_key IS NULL THEN 'unknown' WHEN {table.loaded_at} IS NULL THEN 'inferred'
            WHEN state IN ('inferred', 'completed') THEN 'completed' ELSE 'known' END"""
        )
        members = (
            union_all([existing_members, new_members])
            .join(source_df, "source_key", "left")
            .withColumn("state", state)
        )
        return versioned_table.publish(
            members.select(*DIMENSION_MEMBER_COLUMNS, *attributes)
        )

    def _table(self, name: str) -> ExternalTable:
        return ExternalTable(self.spark, self.schema, name)


def _read_incremental_rows(
    raw: RawLayer, since: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return all versions of the lines and headers of the orders to load."""
    tables = raw.read_all([LINEITEM, ORDERS])
    if since:
        incoming_keys = (
            df.filter(col(table.loaded_at) >= timestamp_ntz_literal(since)).select(
                col(table.key[0]).alias("key")
            )
            for table, df in tables.items()
        )
        # Materialize the keys so that each use of the filtered rows does not rescan both raw tables for them.
        changed_keys = materialize(union_all(incoming_keys).distinct())
        # A Bloom filter false positive matches in both tables, so that order is simply reloaded unchanged.
        tables = {
            table: bloom_filter_rows(
                df,
                changed_keys.toDF(table.key[0]),
                table.key[0],
                key_bucket(table.key[0]),
            )
            for table, df in tables.items()
        }
    return tables[LINEITEM].filter("l_orderkey IS NOT NULL"), tables[ORDERS]


def _extract_source_keys(
    lines: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return three materialized DataFrames, scanning ``lines`` and ``orders`` once each.

    They hold each line's supplier and part keys; the line count, customer key and date of each order that has
    lines; and the keys of the lines with more than ``MAX_VERSIONS_PER_LINE`` versions.
    """
    version_count = count("*").alias("versions")
    line_keys = materialize(
        get_latest_records(
            lines,
            LINEITEM.key,
            LINEITEM.loaded_at,
            ["l_suppkey", "l_partkey"],
            version_count,
        )
    )
    latest_orders = get_latest_records(
        orders, ORDERS.key, ORDERS.loaded_at, ["o_custkey", "o_orderdate"]
    )
    line_counts = line_keys.groupBy("l_orderkey").agg(count("*").alias("lines"))
    headers = line_counts.join(
        latest_orders.withColumnRenamed("o_orderkey", "l_orderkey"),
        "l_orderkey",
        "left",
    )
    skewed_keys = line_keys.filter(col("versions") > MAX_VERSIONS_PER_LINE).select(
        *LINEITEM.key
    )
    return line_keys, *materialize_all(headers, skewed_keys)


def _count_lines_per_bucket(
    existing_facts: DataFrame, headers: DataFrame
) -> dict[int, int]:
    """Count the existing and incoming lines in each bucket of the fact table."""
    counts = union_all(
        [
            existing_facts.selectExpr("l_orderkey", "1 AS lines"),
            headers.select("l_orderkey", "lines"),
        ]
    )
    return dict(
        counts.groupBy(key_bucket("l_orderkey")).sum("lines").collect()
    )  # Safe to collect: under 2,000 rows


def _resolve_dimension_keys(
    line_keys: DataFrame, headers: DataFrame, dimensions: dict[RawTable, DataFrame]
) -> DataFrame:
    """Look up each line's three surrogate keys and order date, returned in a ``links`` struct."""

    def add_surrogate_key(df: DataFrame, table: RawTable) -> DataFrame:
        key_lookup = dimensions[table].select(
            "source_key", col("surrogate_key").alias(f"{table.short_name}_key")
        )
        return lookup_join(df, key_lookup, {DIMENSIONS[table]: "source_key"})

    lines = add_surrogate_key(add_surrogate_key(line_keys, SUPPLIER), PART)
    joined = lookup_join(
        lines, add_surrogate_key(headers, CUSTOMER), "l_orderkey"
    ).fillna(0, SURROGATE_KEYS)
    return joined.select(*LINEITEM.key, struct(*LINE_DIMENSION_KEYS).alias("links"))


def _select_line_values(lines: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Select ``values`` and load time for at most ``MAX_VERSIONS_PER_LINE`` rows per line, including the latest."""
    if not skewed_keys.isEmpty():
        skewed_lines, other_lines = (
            lookup_join(lines, skewed_keys, LINEITEM.key, how)
            for how in ("left_semi", "left_anti")
        )
        lines = union_all(
            [
                other_lines,
                get_latest_records(
                    skewed_lines,
                    LINEITEM.key,
                    LINEITEM.loaded_at,
                    [LINEITEM.loaded_at, *LINE_VALUE_COLUMNS],
                ),
            ]
        )
    return lines.select(
        *LINEITEM.key, LINEITEM.loaded_at, struct(*LINE_VALUE_COLUMNS).alias("values")
    )


def _upsert_fact_lines(
    existing_facts: DataFrame,
    line_values: DataFrame,
    dimension_keys: DataFrame,
    bucket_sizes: dict[int, int],
) -> DataFrame:
    """Upsert the lines in ``dimension_keys``, with their latest ``line_values``, into ``existing_facts``.

    The result is repartitioned into write tasks according to ``bucket_sizes``.
    """
    num_tasks = max(
        math.ceil(sum(bucket_sizes.values()) / LINES_PER_TASK),
        existing_facts.sparkSession.sparkContext.defaultParallelism,
    )
    task_id = assign_write_task(
        "l_orderkey",
        bucket_sizes,
        num_tasks,
        "l_orderkey",
        expr(f"l_linenumber div {LINES_PER_RUN}"),
    )
    non_key_columns = [
        name for name in existing_facts.columns if name not in LINEITEM.key
    ]
    combined = union_all(
        [
            line_values,
            dimension_keys,
            existing_facts.select(
                *LINEITEM.key, struct(*non_key_columns).alias("stored")
            ),
        ]
    )
    facts = get_latest_records(
        combined.withColumn("task", task_id).repartitionById(num_tasks, "task"),
        [*LINEITEM.key, "task"],
        LINEITEM.loaded_at,
        ["values"],
        *(
            first(struct_name, ignorenulls=True).alias(struct_name)
            for struct_name in ("links", "stored")
        ),
    )
    struct_by_column = dict.fromkeys(LINE_VALUE_COLUMNS, "values") | dict.fromkeys(
        LINE_DIMENSION_KEYS, "links"
    )
    columns = (
        f"if(links IS NULL, `stored`.{name}, `{struct_by_column[name]}`.{name}) AS {name}"
        for name in non_key_columns
    )
    return facts.selectExpr(*LINEITEM.key, *columns)


def warehouse_star_load(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    since: str = "2024-01-01",
    load_number: int = 2,
) -> DataFrame:
    """Load the rows that landed at or after ``since`` into the star schema, and list its dimension members.

    If the star schema does not exist yet, it is first backfilled from earlier rows as load ``load_number - 1``.
    New members get the next surrogate keys in ascending source key order. Facts are updated when their order
    header arrives late or changes.
    """
    raw = RawLayer(spark, raw_dir)
    star = StarSchema(spark, resolve_output_dir(spark, out_dir), schema)
    if not star.facts.exists():
        star.load(raw.as_of(since), load_number - 1)
    star.load(raw, load_number, since)
    return star.members_with_facts()
