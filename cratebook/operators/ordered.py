"""Skew-tolerant window functions for groups of any size.

A standard window sends a whole group to one task. Here rows are first range-partitioned by sort order
into slices of similar size, so a large group spans many slices. The window function is evaluated per
slice, then combined with partial aggregates from the group's other slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize


class WindowFrames:
    """Window frames for a given partitioning and ascending sort order."""

    def __init__(self, partition_cols: Sequence[str], order: Sequence[str]):
        window = Window.partitionBy(*partition_cols)
        ascending_window = window.orderBy(*order)
        self.place = struct(*order)
        self.so_far = ascending_window.rowsBetween(Window.unboundedPreceding, 0)
        self.earlier = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
        self.whole = ascending_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # A preceding frame in descending order runs in linear time; Spark recomputes a following frame for every row.
        self.later = window.orderBy(*map(desc, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


class WindowMeasure(NamedTuple):
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowFrames], Column]
    slice_summary: Callable[[WindowFrames], Column]
    across_slices: Callable[[Column, WindowFrames], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums a non-null ``value`` over the current and preceding rows of the group."""
    return WindowMeasure(
        within_slice=lambda frames: F.sum(value).over(frames.so_far),
        slice_summary=lambda frames: F.sum(value),
        across_slices=lambda summary, frames: F.sum(summary).over(frames.earlier),
        combine=lambda local, carry: coalesce(local + carry, local),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the whole group."""
    return WindowMeasure(
        within_slice=lambda frames: F.sum(value).over(frames.whole),
        slice_summary=lambda frames: F.sum(value),
        across_slices=lambda summary, frames: F.sum(summary).over(frames.whole),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` in the preceding rows of the group."""
    return WindowMeasure(
        within_slice=lambda frames: last(value, ignorenulls=True).over(frames.earlier),
        slice_summary=lambda frames: max_by(
            value, when(value.isNotNull(), frames.place)
        ),
        across_slices=lambda summary, frames: last(summary, ignorenulls=True).over(
            frames.earlier
        ),
        combine=coalesce,
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null ``value`` in the following rows of the group."""
    return WindowMeasure(
        within_slice=lambda frames: last(value, ignorenulls=True).over(frames.later),
        slice_summary=lambda frames: min_by(
            value, when(value.isNotNull(), frames.place)
        ),
        across_slices=lambda summary, frames: last(summary, ignorenulls=True).over(
            frames.later
        ),
        combine=coalesce,
    )


def sliced_window(
    df: DataFrame, group: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` over each ``group`` (or over all rows), ascending by ``order``, nulls first.

    ``order`` must uniquely identify each row within its group.
    """
    if not group:
        return sliced_window(
            df.withColumn("_all", lit(True)), ["_all"], order, **measures
        ).drop("_all")
    # Range boundaries are sampled, so materialize to give every downstream branch the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*group, "_slice"]
    slice_frames = WindowFrames(slice_keys, order)
    group_frames = WindowFrames(group, ["_slice"])
    carry_cols = {name: f"_carried_{name}" for name in measures}

    boundary_groups = _filter_slice_boundary_groups(sliced_df, group).groupBy(
        *slice_keys
    )
    summaries_df = boundary_groups.agg(
        *(
            measure.slice_summary(slice_frames).alias(carry_cols[name])
            for name, measure in measures.items()
        )
    )
    carry_df = summaries_df.withColumns(
        {
            carry_cols[name]: measure.across_slices(col(carry_cols[name]), group_frames)
            for name, measure in measures.items()
        }
    )
    windowed_df = sliced_df.withColumns(
        {name: measure.within_slice(slice_frames) for name, measure in measures.items()}
    )
    return (
        lookup_join(
            windowed_df, broadcast(carry_df), slice_keys, null_safe=True
        )  # Broadcasts at most two rows per slice
        .withColumns(
            {
                name: measure.combine(col(name), col(carry_cols[name]))
                for name, measure in measures.items()
            }
        )
        .drop("_slice", *carry_cols.values())
    )


def _filter_slice_boundary_groups(
    sliced_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Keep the rows of each slice's first and last group, the only groups that can span multiple slices."""
    boundary_keys = array(F.min(struct(*group)), F.max(struct(*group)))
    boundaries_df = sliced_df.groupBy("_slice").agg(inline(boundary_keys))
    return lookup_join(
        sliced_df,
        broadcast(boundaries_df),
        [*group, "_slice"],
        "left_semi",
        null_safe=True,
    )  # Broadcasts two rows per slice


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit to each input partition before the shuffle, so a
    large group shuffles at most ``limit`` rows per partition.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)
