import random

from cratebook.analytics.products import frequent_part_kits
from cratebook.operators.itemsets import TILE_ITEMS, Baskets
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, query_duckdb, collect_rows


def test_kits_match_frequent_itemsets_of_three_or_more_parts(spark, lake):
    basket_items = query_duckdb(
        lake,
        "SELECT l_partkey, l_orderkey FROM raw_lineitem WHERE l_partkey IS NOT NULL",
    )
    itemsets = brute_force.find_frequent_itemsets(
        brute_force.group_values_by_key(basket_items), min_support=6
    )
    expected = [
        (",".join(map(str, kit)), len(kit), support)
        for kit, support in itemsets.items()
        if len(kit) >= 3
    ]
    assert expected
    assert_rows_equal(frequent_part_kits(spark, lake, min_baskets=6), expected)


def test_frequent_pairs_are_exact_for_large_and_small_baskets(spark):
    rng = random.Random(5)
    items = range(4 * TILE_ITEMS)
    sizes = [3 * TILE_ITEMS, 2 * TILE_ITEMS, *[TILE_ITEMS + 9] * 5, *[30] * 10, 1]
    basket_items = [
        (item, basket)
        for basket, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    df = spark.createDataFrame(
        [*basket_items, *basket_items[:9], (None, 1), (1, None)],
        "item long, basket long",
    )

    itemsets = brute_force.find_frequent_itemsets(
        brute_force.group_values_by_key(basket_items), min_support=4, max_size=2
    )
    expected = [
        (*pair, n, itemsets[pair[:1]], itemsets[pair[1:]])
        for pair, n in itemsets.items()
        if len(pair) == 2
    ]
    pairs_df = Baskets(df, "basket", "item", min_support=4).frequent_pairs()
    assert_rows_equal(
        collect_rows(pairs_df, "item_a", "item_b", "support", "support_a", "support_b"),
        expected,
    )


def test_skewed_basket_counts_toward_support_without_pair_explosion(spark):
    item_count = 100_000
    df = spark.range(item_count).selectExpr(
        "id AS item", f"explode(array(-1, id div 2, {item_count} + id div 2)) AS basket"
    )
    pairs_df = Baskets(df, "basket", "item", min_support=3).frequent_pairs()
    assert collect_rows(
        pairs_df.selectExpr("count(*)", "max(item_b - item_a)", "min(support)")
    ) == [(item_count // 2, 1, 3)]
