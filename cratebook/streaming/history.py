"""Per-key history for results that late-arriving data can change arbitrarily.

Without a watermark no result is final, so the history is stored in Parquet. In the state store it could
never be evicted, a hot key would be confined to one task, and every scheduled run would load all of it
at startup. The history is bucketed, so a late row requires its batch to read only one extra bucket.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cratebook.operators.joins import lookup_join
from cratebook.sinks.bucket_log import BucketLog


class KeyHistory(NamedTuple):
    """All history ``rows`` for a batch's distinct ``keys``, and the ``buckets`` that contain them."""

    rows: DataFrame
    keys: DataFrame
    buckets: list[int]


def append_and_load_history(
    history: BucketLog, batch_id: int, batch_df: DataFrame, *key_columns: str
) -> KeyHistory:
    """Append ``batch_df`` to ``history`` and load the full history of the batch's non-null keys.

    ``is_arrival`` flags rows from the current batch. ``key_columns`` must determine the history's bucket.
    """
    appended_df, buckets = history.append(batch_id, batch_df)
    keys = appended_df.select(*key_columns).distinct()
    previous_df = lookup_join(
        history.read(buckets, before=batch_id), keys, key_columns, "left_semi"
    )
    history_df = appended_df.selectExpr("*", "true AS is_arrival").unionByName(
        previous_df.selectExpr("*", "false AS is_arrival")
    )
    return KeyHistory(history_df, keys, buckets)


def get_value_range(df: DataFrame, column: str) -> tuple[str | None, str | None]:
    """Return a column's minimum and maximum as strings to avoid time zone conversion."""
    return tuple(
        df.selectExpr(f"string(min(`{column}`))", f"string(max(`{column}`))").first()
    )
