"""Exact frequent itemset mining that is robust to skew in basket size and item frequency.

Baskets are never collected into a single row. They remain (basket, item) rows, and every step is a
join or a count over those rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    explode_outer,
    expr,
    lit,
    size,
)

from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import top_n_per_group
from cratebook.operators.unions import union_all
from cratebook.workspace import materialize

# Baskets with more items than this count as large: they are self-joined only where necessary, in tiles of this size.
TILE_ITEMS = 64


class Baskets:
    """Mine itemsets that occur in at least ``min_support`` baskets, ignoring nulls and duplicate rows."""

    def __init__(self, df: DataFrame, basket: str, item: str, min_support: int):
        self._min_support = min_support
        self._all = materialize(
            df.select(basket, item).toDF("basket", "item").dropna().distinct()
        )
        frequent_items = self._frequent(self._all, "item")
        self._contents = materialize(
            lookup_join(self._all, frequent_items, "item", "inner")
        )

    def count(self) -> Column:
        """Return the number of non-empty baskets as a scalar subquery."""
        return self._all.agg(count_distinct("basket")).scalar()

    def frequent_pairs(self) -> DataFrame:
        """Return frequent pairs ``item_a`` < ``item_b`` with their ``support``, ``support_a`` and ``support_b``.

        Prefix filtering avoids expanding large baskets into pairs. For each item, its ``min_support - 1``
        biggest large baskets are deferred. The smallest basket containing a frequent pair is then deferred
        for neither item, so the pair is still generated. Deferred baskets are only probed for the
        generated pairs.
        """
        large_baskets = materialize(
            _count_tiles_per_basket(self._contents).filter("tiles > 1")
        )
        small_basket_items = lookup_join(
            self._contents, large_baskets, "basket", "left_anti"
        ).withColumn("tiles", lit(1))
        if large_baskets.isEmpty():
            pairs = _count_pairs(small_basket_items)
        else:
            large_basket_items = materialize(
                lookup_join(self._contents, large_baskets, "basket", "inner")
            )
            deferred = top_n_per_group(
                large_basket_items,
                ["item"],
                [desc("tiles"), "basket"],
                self._min_support - 1,
            )
            remaining = lookup_join(
                large_basket_items.drop("tiles"),
                deferred,
                ["basket", "item"],
                "left_anti",
            )
            tiled = materialize(
                lookup_join(remaining, _count_tiles_per_basket(remaining), "basket")
            )
            pairs = self._add_baskets_aside(
                _count_pairs(small_basket_items.unionByName(tiled)),
                deferred,
                large_basket_items,
            )
        return pairs.filter(col("support") >= self._min_support)

    def larger_frequent_sets(self) -> DataFrame:
        """Return every frequent itemset of three or more ``items``, with its ``support``.

        Itemsets grow by one item per iteration, from least to most frequent, so very common items
        are only probed for and never cause join fan-out.
        """
        rarest_first = "if(support_a <= support_b, array(item_a, item_b), array(item_b, item_a)) AS items"
        itemsets = materialize(
            self.frequent_pairs().selectExpr(rarest_first, "support")
        )
        successors = itemsets.selectExpr("items[0] AS last", "items[1] AS item")
        singletons = self._contents.selectExpr("basket", "array(item) AS items")
        occurrences = self._extend(
            singletons, successors.selectExpr("array(last) AS items", "item")
        )

        results = [itemsets.limit(0)]
        while not (
            candidates := materialize(_generate_candidates(itemsets, successors))
        ).isEmpty():
            occurrences = materialize(self._extend(occurrences, candidates))
            itemsets = materialize(self._frequent(occurrences, "items"))
            results.append(itemsets)
        return union_all(results)

    def _frequent(self, occurrences: DataFrame, key: str) -> DataFrame:
        return (
            occurrences.groupBy(key)
            .agg(F.count("*").alias("support"))
            .filter(col("support") >= self._min_support)
        )

    def _extend(self, occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extend each occurrence's ``items`` with each candidate ``item`` that its basket also contains."""
        probes = lookup_join(occurrences, candidates, "items", "inner")
        return probes.join(self._contents, ["basket", "item"], "left_semi").selectExpr(
            "basket", "array_append(items, item) AS items"
        )

    def _add_baskets_aside(
        self, pairs: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
    ) -> DataFrame:
        """Add to each pair's support the baskets that contain both items but were deferred for either."""
        deferred_by_item = deferred.groupBy("item").agg(
            collect_list("basket")
        )  # Fewer than min_support per item
        probes = pairs
        for side in "ab":
            probes = lookup_join(
                probes,
                deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
                f"item_{side}",
            )
        probes = (
            probes.withColumn(
                "aside",
                expr(
                    "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
                ),
            )
            .filter(col("support") + size("aside") >= self._min_support)
            .select(*pairs.columns, explode_outer("aside").alias("basket"))
        )
        for side in "ab":
            memberships = large_basket_items.selectExpr(
                "basket", f"item AS item_{side}", f"true AS holds_{side}"
            )
            probes = lookup_join(probes, memberships, ["basket", f"item_{side}"])
        return probes.groupBy("item_a", "item_b", "support_a", "support_b").agg(
            expr("max(support) + count_if(holds_a AND holds_b) AS support")
        )


def _count_tiles_per_basket(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(
        ceil(F.count("*") / TILE_ITEMS).alias("tiles")
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences by hashing each basket's items into ``tiles`` and self-joining on each pair of tiles.

    Both sides have the same rows and join key, so they are shuffled only once. The merge hint prevents a
    broadcast join: Spark does not account for the row fan-out, and tile pairs would not be spread across tasks.
    """
    join_keys = ["basket", "low_tile", "high_tile"]
    replicated = basket_items.selectExpr(
        "*",
        "pmod(xxhash64(item), tiles) AS tile",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    keyed_items = replicated.selectExpr(
        "basket",
        "least(tile, other)",
        "greatest(tile, other)",
        "item",
        "support",
        "tile",
    )
    left, right = (
        keyed_items.toDF(*join_keys, f"item_{side}", f"support_{side}", f"tile_{side}")
        for side in "ab"
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("item_a < item_b AND tile_a + tile_b = low_tile + high_tile")
        .groupBy("item_a", "item_b", "support_a", "support_b")
        .agg(F.count("*").alias("support"))
    )


def _generate_candidates(itemsets: DataFrame, successors: DataFrame) -> DataFrame:
    """Generate Apriori candidates for extending each itemset by one ``item``.

    The item must form a frequent pair with the itemset's last item, and a frequent itemset with its prefix.
    """
    split_itemsets = itemsets.selectExpr(
        "items",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS last",
    )
    prefix_extensions = split_itemsets.selectExpr("stem", "last AS item")
    candidates = lookup_join(split_itemsets, successors, "last", "inner")
    return candidates.join(prefix_extensions, ["stem", "item"], "left_semi").select(
        "items", "item"
    )
