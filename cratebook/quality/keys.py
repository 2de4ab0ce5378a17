"""Referential integrity and duplicate audits for the keys used in report joins and counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cratebook.operators.unions import union_all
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
    VERSIONED_TABLES,
    RawTable,
)

# Maps each foreign key column to its (child table, parent table).
FOREIGN_KEYS = {
    "o_custkey": (ORDERS, CUSTOMER),
    "c_nationkey": (CUSTOMER, NATION),
    "s_nationkey": (SUPPLIER, NATION),
    "n_regionkey": (NATION, REGION),
    "ps_partkey": (PARTSUPP, PART),
    "ps_suppkey": (PARTSUPP, SUPPLIER),
    "l_partkey": (LINEITEM, PART),
    "l_suppkey": (LINEITEM, SUPPLIER),
    "l_orderkey": (LINEITEM, ORDERS),
}


def _build_count_columns(**aggregates: str) -> list[Column]:
    return [
        expr(f"coalesce({aggregate}, 0) AS {name}")
        for name, aggregate in aggregates.items()
    ]


def join_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each foreign key, count orphan rows and rows that fan out because of duplicate parent keys.

    Neither side is deduplicated. ``joined_rows`` is the number of rows a left join would produce.
    """
    table_dfs = RawLayer(spark, raw_dir).read_all((*VERSIONED_TABLES, NATION, REGION))
    # Count child and parent rows per key for all relationships in one shuffle, without any joins.
    key_dfs = [
        table_dfs[table].selectExpr(
            f"'{foreign_key}' AS child_column",
            f"bigint({key_col}) AS key",
            f"{is_child} AS is_child",
        )
        for foreign_key, (child, parent) in FOREIGN_KEYS.items()
        for table, key_col, is_child in (
            (child, foreign_key, True),
            (parent, parent.key[0], False),
        )
    ]
    foreign_keys_df = spark.tvf.explode(lit(list(FOREIGN_KEYS))).toDF("child_column")
    key_counts_df = (
        union_all([*key_dfs, foreign_keys_df])
        .groupBy("child_column", "key")
        .agg(
            *_build_count_columns(
                children="count_if(is_child)",
                parents="count_if(NOT is_child AND key IS NOT NULL)",
            )
        )
    )
    return key_counts_df.groupBy("child_column").agg(
        *_build_count_columns(
            child_rows="sum(children)",
            null_rows="sum(children) FILTER (WHERE key IS NULL)",
            orphan_rows="sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0)",
            orphan_keys="count_if(key IS NOT NULL AND parents = 0)",
            multiplied_rows="sum(children) FILTER (WHERE parents > 1)",
            joined_rows="sum(children * greatest(parents, 1))",
        )
    )


def audit_duplicates(df: DataFrame, table: RawTable) -> DataFrame:
    """Return one row counting the null-key rows, distinct keys, duplicates and superseded versions in ``table``."""
    version_counts_df = df.groupBy(*table.key, table.loaded_at).count()
    key_counts_df = version_counts_df.groupBy(*table.key).agg(
        F.sum("count").alias("key_rows"), count("*").alias("versions")
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    return key_counts_df.withColumn("keyed", expr(key_not_null)).agg(
        lit(table.name).alias("table_name"),
        *_build_count_columns(
            row_count="sum(key_rows)",
            keyless_rows="sum(key_rows) FILTER (WHERE NOT keyed)",
            key_count="count_if(keyed)",
            repeated_keys="count_if(keyed AND key_rows > 1)",
            copy_rows="sum(key_rows - versions) FILTER (WHERE keyed)",
            superseded_rows="sum(versions - 1) FILTER (WHERE keyed)",
            max_rows_per_key="max(key_rows) FILTER (WHERE keyed)",
        ),
    )


def repeated_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the exact duplicates and superseded versions in each raw table, since both inflate the reports.

    For each table, row count = null-key rows + distinct keys + duplicates + superseded versions.
    """
    table_dfs = RawLayer(spark, raw_dir).read_all(VERSIONED_TABLES)
    return union_all(audit_duplicates(df, table) for table, df in table_dfs.items())
