"""Connected components by iterative graph contraction.

Each iteration merges nodes into nearby nodes with a low hash, shrinking the graph by a constant factor in
expectation. A chain of n nodes takes about log n iterations rather than n, and a star takes one. A node's
neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize


def assign_connected_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Assign the same ``group_id`` to all members transitively connected by shared ``link_col`` values.

    The ID is the group's smallest ``member_col`` value. Null links are ignored. ``memberships`` is read several
    times, so materialize it if it is expensive to compute. The result is materialized.
    """
    pairs = memberships.select(
        col(member_col).alias("node"), col(link_col).alias("link")
    )
    # Connecting a link's members to one hub gives the same components as generating all pairwise edges.
    hubs = pairs.groupBy("link").agg(F.min("node").alias("other"))
    labels = label_components(lookup_join(pairs, hubs, "link", "inner"))

    group_ids = labels.groupBy("label").agg(F.min("node").alias("group_id"))
    connected_nodes = lookup_join(labels, group_ids, "label")
    all_nodes = pairs.select("node").distinct().join(connected_nodes, "node", "left")
    return materialize(
        all_nodes.select(
            col("node").alias(member_col),
            coalesce("group_id", "node").alias("group_id"),
        )
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each connected ``node``, given edges between ``node`` and ``other``."""
    mappings = []
    edges = _deduplicate_edges(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))))
        relabelled = lookup_join(edges, mappings[-1], "node").selectExpr(
            "other AS node", "label AS other"
        )
        edges = _deduplicate_edges(
            lookup_join(relabelled, mappings[-1], "node").selectExpr(
                "label AS node", "other"
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup_join(mapping, final_labels, "label").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return materialize(labels) if mappings else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(normalized.distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's min-hash neighbour, whichever hashes lower."""

    def build_sort_key(column: str) -> str:
        return f"named_struct('hash', xxhash64({seed}, {column}), 'node', {column})"

    neighbours = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    first_hop = neighbours.groupBy("node").agg(
        expr(f"min_by(other, xxhash64({seed}, other)) AS pick")
    )
    second_hop = lookup_join(
        first_hop, first_hop.selectExpr("node AS pick", "pick AS next_pick"), "pick"
    )
    return second_hop.selectExpr(
        "node",
        f"least({build_sort_key('pick')}, {build_sort_key('next_pick')}).node AS label",
    )
