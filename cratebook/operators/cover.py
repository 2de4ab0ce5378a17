"""Greedy set cover: find a small set of providers that covers every item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cratebook.operators.joins import lookup_join
from cratebook.workspace import ScratchSeries, materialize


def find_minimal_set_cover(
    pairs: DataFrame, provider_col: str, item_col: str
) -> DataFrame:
    """Assign each item in the distinct, materialized ``pairs`` to a provider from a minimal cover.

    ``provider_col`` must be an integer column. No selected provider is redundant: each covers an item that no
    other selected provider covers. ``choices`` is the item's number of candidate providers.
    """
    offers = pairs.select(
        col(provider_col).alias("provider"), col(item_col).alias("item")
    )
    assignments = _prune_redundant_providers(offers, _greedy_cover(offers))
    provider_counts = offers.groupBy("item").agg(count("*").alias("choices"))
    return provider_counts.join(assignments, "item").withColumnsRenamed(
        {"item": item_col, "provider": provider_col}
    )


def _greedy_cover(offers: DataFrame) -> DataFrame:
    """Select providers greedily by most uncovered items, breaking ties by lowest key.

    A provider that ranks first for all its uncovered items would be selected before any competitor, so each
    iteration selects all such providers at once. In the worst case, a chain of tied, overlapping providers in
    key order resolves only from one end and takes one iteration per selected provider.
    """
    selected = ScratchSeries(offers.sparkSession)
    while True:
        gains = offers.groupBy("provider").agg(count("*").alias("gain"))
        best_provider = expr("min(struct(-gain, provider, gain)) AS favourite")
        best_per_item = (
            lookup_join(offers, gains, "provider").groupBy("item").agg(best_provider)
        )
        newly_selected = (
            best_per_item.groupBy("favourite.provider", "favourite.gain")
            .count()
            .filter("count = gain")
        )
        covered = lookup_join(
            offers,
            selected.add(newly_selected.select("provider")),
            "provider",
            "left_semi",
        ).select("item")
        offers = materialize(lookup_join(offers, covered, "item", "left_anti"))
        if offers.isEmpty():
            return selected.read()


def _prune_redundant_providers(offers: DataFrame, selected: DataFrame) -> DataFrame:
    """Assign each item to its highest-ranked selected provider, dropping unused providers until none is redundant.

    The lowest-ranked redundant provider is never assigned an item, so each iteration drops at least one.
    """
    while True:
        offers = materialize(lookup_join(offers, selected, "provider", "left_semi"))
        provider_stats = materialize(
            lookup_join(offers, offers.groupBy("item").count(), "item")
            .groupBy("provider")
            .agg(expr("min(count) = 1 AS is_needed"), count("*").alias("items"))
        )
        assignments = (
            lookup_join(offers, provider_stats, "provider")
            .groupBy("item")
            .agg(
                expr(
                    "max(struct(is_needed, items, xxhash64(provider), provider)).provider AS provider"
                )
            )
        )
        if provider_stats.filter("NOT is_needed").isEmpty():
            return assignments
        selected = assignments.select("provider").distinct()
