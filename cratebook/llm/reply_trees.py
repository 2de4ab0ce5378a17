"""Extract root-to-leaf paths from reply trees using self-joins with pointer doubling.

A tree of depth d takes about 2 log2 d joins on ids alone. Texts are joined once, to the selected paths.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct

from cratebook.llm.corpus import join_decisions
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import row_number, sliced_window, top_n_per_group
from cratebook.workspace import materialize

MESSAGE_KEY = ["conv_id", "message_id"]
CONTENT_COLUMNS = ["score", "parent_id", "role", "text"]
POSITION_COLUMNS = ["branch", "branch_score", "turn"]
# Conversations with more messages than this count as large and are never collected into a single task.
MAX_COLLECTED_MESSAGES = 1_000


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that reply to the previous row.

    All rows are kept, including duplicates, and are ordered by turn (nulls last), then role and text.
    Consecutive turn numbers are reused as message ids, so only irregular conversations need their texts sorted.
    """
    df = turns.select("conv_id", col("turn").cast("bigint"), "role", "text")
    if not (irregular_ids := materialize(_find_irregular_conversations(df))).isEmpty():
        consecutive_df, irregular_df = _split_by_conversations(df, irregular_ids)
        df = consecutive_df.union(materialize(_renumber_turns(irregular_df)))
    return df.selectExpr(
        "conv_id",
        "turn AS message_id",
        "try_subtract(turn, 1) AS parent_id",
        "role",
        "text",
        "0d AS score",
    )


def _split_by_conversations(df: DataFrame, conv_ids: DataFrame) -> list[DataFrame]:
    """Split ``df`` into unmatched and matched rows, in that order, against the materialized ``conv_ids``."""
    join_key = {"conv_id": col("conv_id")}
    return [
        join_decisions(df, conv_ids, join_key, how).select("document.*")
        for how in ("left_anti", "left_semi")
    ]


def _find_irregular_conversations(df: DataFrame) -> DataFrame:
    """Return each ``conv_id`` that has a null, duplicate or missing turn number."""
    is_consecutive = "count(turn) = sum(count) AND try_subtract(max(turn), min(turn)) <=> count(turn) - 1"
    conversations = df.groupBy("conv_id", "turn").count().groupBy("conv_id")
    return (
        conversations.agg(expr(is_consecutive).alias("consecutive"))
        .filter("NOT consecutive")
        .select("conv_id")
    )


def _renumber_turns(df: DataFrame) -> DataFrame:
    flagged = df.withColumn("unplaced", col("turn").isNull())
    numbered = sliced_window(
        flagged, ["conv_id"], ["unplaced", "turn", "role", "text"], place=row_number()
    )
    return numbered.withColumn("turn", col("place")).select(*df.columns)


def select_best_branches(messages: DataFrame, top_n: int | None = 1) -> DataFrame:
    """Return the turns of each conversation's ``top_n`` root-to-leaf paths, or of all paths if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``conv_id``, ``branch`` (the path's 1-based rank), ``branch_score`` (the mean score of its messages),
    ``turn`` (0-based), ``role`` and ``text``. Ties go to the longer path, then to the smaller leaf id.

    A message with a null or unknown parent is a root, and a null score counts as 0. Duplicate ids keep the
    highest-scoring row. Messages that have a null key column or descend from a cycle are dropped.
    """
    return DataFrame.union(*select_branches_by_size(messages, top_n))


def select_branches_by_size(
    messages: DataFrame,
    top_n: int | None = 1,
    gathered_messages: int = MAX_COLLECTED_MESSAGES,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`select_best_branches`, but return small and large conversations separately.

    Small conversations (up to ``gathered_messages`` rows) are partitioned by ``conv_id``, so grouping their
    turns does not shuffle the texts again. Large conversations are distributed by message.
    """
    valid_df = messages.dropna(subset=MESSAGE_KEY).selectExpr(
        *MESSAGE_KEY,
        "coalesce(double(score), 0d) AS score",
        "parent_id",
        "role",
        "text",
    )
    large_ids = materialize(
        valid_df.groupBy("conv_id")
        .count()
        .filter(col("count") > gathered_messages)
        .select("conv_id")
    )
    small_steps, large_steps = _split_by_conversations(
        _select_best_path_steps(valid_df, top_n), large_ids
    )
    small_messages, large_messages = _split_by_conversations(valid_df, large_ids)

    contents = _deduplicate_messages(large_messages, *CONTENT_COLUMNS)
    # With top_n, a message is on few paths, so its text need not be shuffled again. Without it, fan-out is unbounded.
    large_turns = (
        large_steps.join(contents, MESSAGE_KEY)
        if top_n
        else lookup_join(large_steps, contents, MESSAGE_KEY)
    )
    return _attach_texts_by_grouping(small_steps, small_messages), large_turns.select(
        "conv_id", *POSITION_COLUMNS, "role", "text"
    )


def _attach_texts_by_grouping(steps: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach texts to ``steps`` with a group-by, since a join would require partitioning by the full message key."""
    positions = steps.select(*MESSAGE_KEY, struct(*POSITION_COLUMNS).alias("place"))
    contents = messages.select(*MESSAGE_KEY, struct(*CONTENT_COLUMNS).alias("content"))
    combined = positions.unionByName(contents, allowMissingColumns=True).repartition(
        "conv_id"
    )
    grouped = combined.groupBy(*MESSAGE_KEY).agg(
        collect_list("place").alias("places"), F.max("content").alias("best")
    )
    return grouped.select("conv_id", inline("places"), "best.role", "best.text")


def _select_best_path_steps(messages: DataFrame, top_n: int | None) -> DataFrame:
    """Return the key and ``POSITION_COLUMNS`` of each message on each selected path."""
    edges = _deduplicate_messages(messages, "score", "parent_id")
    parents = messages.selectExpr(*MESSAGE_KEY, "message_id AS ancestor").distinct()
    pointers = lookup_join(
        edges, parents, {"conv_id": "conv_id", "parent_id": "message_id"}
    )
    levels = _build_ancestor_levels(
        pointers.selectExpr(*MESSAGE_KEY, "ancestor", "score AS total", "1L AS turns")
    )

    non_leaves = levels[0].selectExpr("conv_id", "ancestor AS message_id").distinct()
    leaves = _get_rooted_messages(levels).join(non_leaves, MESSAGE_KEY, "left_anti")
    leaves = leaves.selectExpr("*", "-total / turns AS lack", "-turns AS brevity")
    order_by = ["lack", "brevity", "message_id"]
    if top_n is None:
        ranked = sliced_window(leaves, ["conv_id"], order_by, branch=row_number())
    else:
        ranked = top_n_per_group(leaves, ["conv_id"], order_by, top_n, "branch")
    leaf_steps = ranked.selectExpr(
        *MESSAGE_KEY,
        "bigint(branch)",
        "total / turns AS branch_score",
        "turns - 1 AS turn",
    )
    return _expand_paths(leaf_steps, levels[:-1])


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    return (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.max(struct(*columns)).alias("best"))
        .select(*MESSAGE_KEY, "best.*")
    )


def _build_ancestor_levels(pointers: DataFrame) -> list[DataFrame]:
    """Build jump tables: level n maps each unresolved message to its 2^n-th ``ancestor``, or null past the root.

    ``turns`` and ``total`` hold the count and score sum of the messages traversed. Iteration also stops at a
    level where no message reaches a root, because all remaining messages then lead into a cycle.
    """
    levels = []
    while True:
        levels.append(level := materialize(pointers))
        message_count, unresolved_count = level.agg(
            count("*"), count("ancestor")
        ).first()
        if unresolved_count in (0, message_count):
            return levels
        latest_pointers = level.filter("ancestor IS NOT NULL").union(
            _get_rooted_messages(levels)
        )
        ancestors = latest_pointers.select(
            *MESSAGE_KEY, struct("ancestor", "total", "turns").alias("above")
        )
        joined = lookup_join(
            level, ancestors, {"conv_id": "conv_id", "ancestor": "message_id"}, "inner"
        )
        pointers = joined.selectExpr(
            *MESSAGE_KEY,
            "above.ancestor",
            "total + above.total AS total",
            "turns + above.turns AS turns",
        )


def _get_rooted_messages(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("ancestor IS NULL")


def _expand_paths(steps: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths, longest jumps first. Each distance is a unique sum of powers of two."""
    for level, jumps in reversed(list(enumerate(levels))):
        steps = materialize(steps)
        joined = lookup_join(
            steps, jumps.select(*MESSAGE_KEY, "ancestor").dropna(), MESSAGE_KEY, "inner"
        )
        ancestor_steps = joined.withColumns(
            {"message_id": col("ancestor"), "turn": col("turn") - 2**level}
        )
        steps = steps.union(ancestor_steps.drop("ancestor"))
    return steps
