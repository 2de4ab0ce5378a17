"""Raw column profiling: completeness, cardinality, code variants, exact quartiles and skewed keys."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    to_date,
)
from pyspark.sql.types import NumericType, StringType

from cratebook.functions.codes import normalize_code
from cratebook.operators.joins import lookup_join, with_group_totals
from cratebook.operators.quantiles import (
    exact_quantiles,
    lower_median,
    percentile,
    upper_median,
)
from cratebook.operators.unions import union_all
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PART,
    PARTSUPP,
    SUPPLIER,
    VERSIONED_TABLES,
)
from cratebook.workspace import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
PROFILE_SHARDS = 1024

CODE_COLUMNS = {
    LINEITEM: ["l_returnflag"],
    ORDERS: ["o_orderstatus", "o_orderpriority"],
    CUSTOMER: ["c_mktsegment"],
    PART: ["p_type", "p_container"],
}
AMOUNT_COLUMNS = {
    LINEITEM: ["l_extendedprice", "l_discount"],
    ORDERS: ["o_totalprice"],
    CUSTOMER: ["c_acctbal"],
    SUPPLIER: ["s_acctbal"],
    PART: ["p_retailprice"],
    PARTSUPP: ["ps_supplycost"],
}
JOIN_KEY_COLUMNS = {
    LINEITEM: ["l_suppkey", "l_partkey"],
    ORDERS: ["o_custkey"],
    PARTSUPP: ["ps_suppkey"],
}
QUARTILES = {
    "lower_quartile": percentile(25),
    "lower_median": lower_median,
    "upper_median": upper_median,
    "upper_quartile": percentile(75),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of statistics per column of each named table in a single pass.

    Only the distinct count is approximate. The per-partition sketches are merged in two stages,
    since merging them all at once would overload a single task.
    """
    return (
        union_all(
            _profile_shards(df).withColumn("table_name", lit(name))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count - filled) AS null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
            F.sum("blank_count").alias("blank_count"),
            F.max("max_length").alias("max_length"),
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
        )
    )


def _profile_shards(df: DataFrame) -> DataFrame:
    """Compute partial column statistics for each shard of the input partitions."""
    hash_exprs, profile_exprs = [], []
    for index, field in enumerate(df.schema):
        column = f"`{field.name}`"
        is_string = isinstance(field.dataType, StringType)
        is_numeric = isinstance(field.dataType, NumericType)
        hash_exprs.append(f"nvl2({column}, xxhash64({column}), NULL) AS _hash_{index}")
        statistics = {
            "row_count": "count(_is_row)",
            "filled": f"count(_hash_{index})",
            "sketch": f"hll_sketch_agg(_hash_{index}, {SKETCH_PRECISION})",
            "blank_count": (
                f"count_if(trim({column}) = '')" if is_string else "bigint(NULL)"
            ),
            "max_length": f"max(length({column}))" if is_string else "int(NULL)",
            "min_number": f"double(min({column}))" if is_numeric else "double(NULL)",
            "max_number": f"double(max({column}))" if is_numeric else "double(NULL)",
        }
        profile_exprs.append(
            f"struct({', '.join(f'{statistic} AS {name}' for name, statistic in statistics.items())})"
        )
    sharded_df = df.selectExpr(
        "*",
        *hash_exprs,
        f"spark_partition_id() % {PROFILE_SHARDS} AS _shard",
        "true AS _is_row",
    )
    # Add a placeholder row so that an empty table still produces a profile for each column.
    grouped_by_shard = union_all(
        [sharded_df, df.sparkSession.sql("SELECT 0 AS _shard")]
    ).groupBy("_shard")
    profile_map = map_from_arrays(lit(df.columns), array(*map(expr, profile_exprs)))
    return grouped_by_shard.agg(
        explode(profile_map).alias("column_name", "profile")
    ).select("column_name", "profile.*")


def raw_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every column of the six large raw tables: nulls, distinct values, blanks, lengths and range."""
    tables = RawLayer(spark, raw_dir).read_all(VERSIONED_TABLES)
    return profile_columns({table.name: df for table, df in tables.items()})


def code_value_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List every raw variant of the codes that reports group or count by, with its row share and first-seen date.

    Reports match codes exactly, so a ``clean_value`` with multiple ``spellings`` is split across
    several groups.
    """
    codes_df = union_all(
        df.unpivot(
            to_date(table.loaded_at).alias("day"),
            CODE_COLUMNS[table],
            "column_name",
            "raw_value",
        )
        for table, df in RawLayer(spark, raw_dir).read_all(CODE_COLUMNS).items()
    )
    counts_df = materialize(
        codes_df.groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("day").alias("first_seen"))
        .withColumn("clean_value", normalize_code("raw_value"))
    )
    counts_df = with_group_totals(
        counts_df, ["column_name", "clean_value"], spellings=count("*")
    )
    counts_df = with_group_totals(
        counts_df, ["column_name"], table_rows=F.sum("row_count")
    )
    share = expr("row_count / table_rows AS row_share")
    return counts_df.select(
        "column_name",
        "raw_value",
        "row_count",
        share,
        "clean_value",
        "spellings",
        "first_seen",
    )


def exact_amount_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute exact quartiles and lower and upper medians of every money and rate column, for audits.

    Values are selected by exact rank, without interpolation, over all rows including duplicates and earlier versions.
    """
    amounts_df = union_all(
        df.unpivot([], AMOUNT_COLUMNS[table], "column_name", "amount")
        for table, df in RawLayer(spark, raw_dir).read_all(AMOUNT_COLUMNS).items()
    )
    # A column with no non-null values has no quartiles, but still gets an output row.
    column_names = lit(
        [name for columns in AMOUNT_COLUMNS.values() for name in columns]
    )
    column_names_df = spark.tvf.explode(column_names).toDF("column_name")
    quartiles_df = exact_quantiles(amounts_df, ["column_name"], "amount", QUARTILES)
    return column_names_df.join(quartiles_df, "column_name", "left").fillna(
        0, ["value_count"]
    )


def find_heavy_hitters(
    dfs_by_column: Mapping[str, DataFrame], one_in: int
) -> DataFrame:
    """Find and count the values that make up at least ``1 / one_in`` of each named column's non-null values.

    The first pass keeps ``2 * one_in`` counters per column (Misra and Gries, 1982) and has no false
    negatives. The second counts those candidates exactly. Neither shuffles the column's other values.
    """

    def mask_non_candidates(column: str, df: DataFrame) -> DataFrame:
        values_df = df.select(col(column).alias("value")).dropna()
        freq_items_df = values_df.freqItems(["value"], support=1 / (2 * one_in)).toDF(
            "values"
        )
        candidates_df = freq_items_df.selectExpr("explode(values) AS value").withColumn(
            "key_value", col("value")
        )
        joined_df = lookup_join(
            values_df, broadcast(candidates_df), "value"
        )  # Broadcasts at most 2 * one_in rows
        return joined_df.select(lit(column).alias("column_name"), "key_value")

    return (
        union_all(starmap(mask_non_candidates, dfs_by_column.items()))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", expr("sum(estimated_rows) OVER (PARTITION BY column_name)")
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") * one_in >= col("total_rows"))
        )
    )


def approx_heavy_keys(
    spark: SparkSession, raw_dir: str, one_in: int = 200
) -> DataFrame:
    """Find supplier, product and customer keys that account for at least ``1 / one_in`` of lines, offers or orders.

    These skewed keys would overload a single task in a regular join. Their counts are exact.
    """
    tables = RawLayer(spark, raw_dir).read_all(JOIN_KEY_COLUMNS)
    return find_heavy_hitters(
        {name: df for table, df in tables.items() for name in JOIN_KEY_COLUMNS[table]},
        one_in,
    )
