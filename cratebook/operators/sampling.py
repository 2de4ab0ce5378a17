"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lit, row_number, shiftright, xxhash64

from cratebook.operators.joins import lookup_join
from cratebook.operators.quantiles import with_cumulative_counts
from cratebook.workspace import materialize

HASH_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, percent: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n * percent / 100)`` of each stratum's n rows, adding a ``weight`` of n / sample size.

    Selects the rows with the lowest hashes of the unique ``key_col``, so input order does not matter.
    Rows are counted in 2**14 buckets by the leading bits of their hash. Only buckets that contribute to
    the sample are sorted, each independently. ``df`` is read twice.
    """
    key_hash = xxhash64(lit(seed), key_col)
    bucketed_df = df.withColumn("_urn", shiftright(key_hash, 64 - HASH_BUCKET_BITS))
    bucket_keys = [stratum_col, "_urn"]
    bucket_quotas_df = materialize(
        with_cumulative_counts(
            bucketed_df.groupBy(*bucket_keys).agg(count("*").alias("weight")),
            [stratum_col],
            "_urn",
        )
        .withColumn("quota", expr(f"(value_count * {percent:d} + 99) div 100"))
        .selectExpr(
            *bucket_keys,
            "quota - (counted - weight) AS _places",
            "value_count / quota AS weight",
        )
        .filter("_places > 0")
    )
    return (
        lookup_join(bucketed_df, bucket_quotas_df, bucket_keys, "inner", null_safe=True)
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*bucket_keys).orderBy(key_hash, key_col)
            ),
        )
        .filter("_place <= _places")
        .select(*df.columns, "weight")
    )
