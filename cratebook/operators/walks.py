"""Graph algorithms: breadth-first search and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cratebook.operators.joins import lookup_join
from cratebook.operators.unions import union_all
from cratebook.workspace import ScratchSeries, materialize

STEPS_PER_CHECKPOINT = 5


def breadth_first_search(
    sources_df: DataFrame, edges_df: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Run a breadth-first search over distinct member-link edges; members sharing a link are one hop apart.

    Returns every reachable member with its distance in ``hops`` and ``links_back``, the number of links
    it shares with members of the previous level. An edge is pruned once its link is traversed or its
    member visited, so each iteration processes fewer edges.
    """
    levels = ScratchSeries(edges_df.sparkSession)
    hops = 0
    frontier_df = levels.add(
        sources_df.selectExpr(member_col, "0L AS links_back", "0 AS hops")
    )
    while not frontier_df.isEmpty():
        hops += 1
        traversed_df = lookup_join(
            edges_df, frontier_df, member_col, "left_semi"
        ).select(link_col, lit(True).alias("crossed"))
        unvisited_df = materialize(
            lookup_join(
                lookup_join(edges_df, frontier_df, member_col, "left_anti"),
                traversed_df.distinct(),
                link_col,
            )
        )
        next_frontier_df = (
            unvisited_df.filter("crossed")
            .groupBy(member_col)
            .agg(count("*").alias("links_back"))
        )
        frontier_df = levels.add(next_frontier_df.withColumn("hops", lit(hops)))
        edges_df = unvisited_df.filter("crossed IS NULL").drop("crossed")
    return levels.read()


def page_rank(
    edges_df: DataFrame, vertex_cols: tuple[str, str], iterations: int, damping: float
) -> dict[str, DataFrame]:
    """Run weighted PageRank on a bipartite graph for exactly ``iterations`` steps from uniform scores.

    ``edges_df`` has one ``weight`` per pair of keys in ``vertex_cols``. Returns a DataFrame per side
    with each vertex's ``strength`` (weighted degree) and ``score``. Scores sum to 1 across both sides.

    Each side's scores depend only on the other side's scores from the previous step. Updates therefore
    alternate between sides and propagate two consecutive steps' scores at a time, so each step needs
    one join with the edges instead of two.
    """
    edges_df = materialize(edges_df)
    source_col, target_col = vertex_cols
    strength = F.sum("weight").alias("strength")
    uniform_score = 1 / max(
        union_all(
            edges_df.select(vertex_col).distinct() for vertex_col in vertex_cols
        ).count(),
        1,
    )

    def compute_updated_score(score_col: str) -> Column:
        return (1 - damping) * uniform_score + damping * expr(
            f"sum({score_col} * weight / strength)"
        )

    ranks = {
        source_col: edges_df.groupBy(source_col).agg(
            strength, lit(uniform_score).alias("next_score")
        )
    }
    for step in range(iterations + 1):
        score = compute_updated_score("score") if step else lit(uniform_score)
        # Between checkpoints, steps in the same direction reuse one shuffle of the edges; only scores are reshuffled.
        ranks[target_col] = (
            lookup_join(edges_df, ranks[source_col], source_col, "inner")
            .groupBy(target_col)
            .agg(
                strength,
                score.alias("score"),
                compute_updated_score("next_score").alias("next_score"),
            )
        )
        if (iterations - step) % STEPS_PER_CHECKPOINT == 1:
            ranks[target_col] = materialize(ranks[target_col])
        source_col, target_col = target_col, source_col
    return {
        source_col: ranks[source_col].drop("next_score"),
        target_col: ranks[target_col].selectExpr(
            target_col, "strength", "next_score AS score"
        ),
    }
