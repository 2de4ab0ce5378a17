"""Format conversations as training text with a loss mask."""

from collections.abc import Collection
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    make_valid_utf8,
    replace,
    sort_array,
    struct,
    when,
)

from cratebook.llm.reply_trees import select_branches_by_size

ESCAPE = "\\"
MAX_TURNS_PER_PART = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Backslashes and delimiters inside roles and texts are escaped as a backslash followed by a digit.
    Escaping is reversible and prevents message content from opening or closing a turn.
    """

    opening: str = "### "
    closing: str = "</turn>"
    separator: str = ": "

    def __post_init__(self):
        for marker in astuple(self):
            overlaps_itself = any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            )
            if not marker or overlaps_itself or set(marker) & set(f"{ESCAPE}0123"):
                raise ValueError(
                    f"{marker!r} could not be told from the text around it"
                )

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.opening), self._escaped(role, self._codes()), lit(self.separator)
        )

    def body(self, text: Column) -> Column:
        """Escape message text. Separators stay unescaped because parsing only splits on a turn's first one."""
        return self._escaped(text, self._codes()[:-1])

    def unescape(self, escaped: str) -> str:
        for marker, code in reversed(self._codes()):
            escaped = escaped.replace(code, marker)
        return escaped

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse ``formatted`` into one ``(role, text)`` pair per turn."""
        *rendered_turns, _ = formatted.split(self.closing)
        turns = (
            turn.removeprefix(self.opening).partition(self.separator)
            for turn in rendered_turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in turns]

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (marker, f"{ESCAPE}{digit}")
            for digit, marker in enumerate((ESCAPE, *astuple(self)))
        ]

    @staticmethod
    def _escaped(text: Column, escape_codes: list[tuple[str, str]]) -> Column:
        text = make_valid_utf8(coalesce(text, lit("")))
        for marker, code in escape_codes:
            text = replace(text, lit(marker), lit(code))
        return text


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    branches: int | None = 1,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format each reply-tree path chosen by :func:`select_best_branches` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``part``, ``n_turns``, the ``formatted`` text, and
    ``loss_spans``, the offsets of the texts from ``trained_roles`` (zero-based ``start``, exclusive ``stop``,
    in code points). Null roles and texts are treated as empty. A conversation longer than ``part_turns``
    turns continues in rows with ``part`` 1, 2 and so on, so no single row or task has to hold all of it.
    This only affects trees with more than ``part_turns`` rows, which are flagged as ``large``.
    """
    small_chats, large_chats = (
        _format_paths(paths, template, trained_roles, part_turns)
        for paths in select_branches_by_size(messages, branches, part_turns)
    )
    return small_chats.withColumn("large", lit(False)).union(
        large_chats.withColumn("large", lit(True))
    )


def _format_paths(
    paths: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_turns: int,
) -> DataFrame:
    turns = paths.select(
        "conv_id",
        "branch",
        "branch_score",
        floor(col("turn") / part_turns).alias("part"),
        "turn",
        template.header(col("role")).alias("header"),
        template.body(col("text")).alias("body"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    rendered = concat("header", "body", lit(template.closing)).alias("written")
    running_window = Window.partitionBy("conv_id", "branch", "part").orderBy("turn")
    with_offsets = turns.withColumn(
        "stop", F.sum(F.length(rendered)).over(running_window) - len(template.closing)
    )
    span = struct((col("stop") - F.length("body")).alias("start"), "stop")
    return with_offsets.groupBy("conv_id", "branch", "branch_score", "part").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("turn", rendered)))["written"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )
