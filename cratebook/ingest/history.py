"""Build slowly changing dimension (SCD Type 2) history from repeated dimension exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cratebook import files
from cratebook.operators.ordered import (
    next_non_null,
    row_number,
    previous_non_null,
    sliced_window,
)
from cratebook.sinks.folders import replace_folder
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER
from cratebook.workspace import resolve_output_dir


def build_validity_periods(
    df: DataFrame, key: Sequence[str], loaded_at: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with equal ``attributes`` into validity periods, using null-safe equality.

    Periods are numbered from 1 per key. ``valid_to`` is exclusive, and null for the current period.
    """
    state = struct(*attributes)
    start = col("valid_from")
    versions = df.select(
        *key, *attributes, col(loaded_at).alias("valid_from")
    ).distinct()
    with_previous = sliced_window(
        versions, key, ["valid_from"], state_before=previous_non_null(state)
    )
    changes = with_previous.filter(~state.eqNullSafe(col("state_before"))).drop(
        "state_before"
    )
    periods = sliced_window(
        changes,
        key,
        ["valid_from"],
        period_number=row_number(),
        valid_to=next_non_null(start),
    )
    return periods.select(
        *key, col("period_number").cast("int"), *attributes, "valid_from", "valid_to"
    )


def customer_history(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's nation and segment to ``customer_history``.

    Changes to other columns do not start a new period. A customer's periods are contiguous, and the
    last is open-ended.
    """
    customers = RawLayer(spark, raw_dir).read(CUSTOMER)
    periods = build_validity_periods(
        customers, CUSTOMER.key, CUSTOMER.loaded_at, ["c_nationkey", "c_mktsegment"]
    )
    return replace_folder(
        periods, files.join(resolve_output_dir(spark, out_dir), "customer_history")
    )
