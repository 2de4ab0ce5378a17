"""Recommendations match the model's exact top N without generating a candidate row per already purchased product."""

import random
from collections import Counter

import pytest

from cratebook.models import recommendations
from cratebook.models.recommendations import MARKET_WEIGHT, recommend
from tests.support.compare import assert_rows_equal
from tests.support.session import create_non_adaptive_session, find_plan_nodes


@pytest.mark.parametrize("top", [10, 70])
def test_top_n_matches_brute_force_scoring(shuffling, monkeypatch, top):
    monkeypatch.setattr(recommendations, "READERS_PER_COPY", 5)
    rng = random.Random(1)
    history = [set(range(size)) for size in (1, 54, 55, 63, 64, 65, 128, 295, 300)]
    history += [set(rng.sample(range(300), size)) for size in (1, 2, 5, 20, 100)]
    supplier_by_product = {
        product: product % 2 if product < 200 else product // 5
        for product in range(300)
    }
    buyer_counts = Counter(product for purchased in history for product in purchased)
    supplier_sales = Counter(
        supplier_by_product[product] for product in buyer_counts.elements()
    )

    def get_top_products(purchased: set[int]) -> list[int]:
        purchases_by_supplier = Counter(
            supplier_by_product[product] for product in purchased
        )
        scores = {
            product: max(
                count / buyer_counts.total() * len(purchased) * MARKET_WEIGHT,
                count
                / supplier_sales[supplier_by_product[product]]
                * purchases_by_supplier[supplier_by_product[product]],
            )
            for product, count in buyer_counts.items()
        }
        return sorted(
            buyer_counts.keys() - purchased,
            key=lambda product: (-scores[product], product),
        )[:top]

    rows = [
        (customer, product, supplier_by_product[product])
        for customer, purchased in enumerate(history)
        for product in purchased
    ]
    purchases_df = shuffling.createDataFrame(
        rows, "o_custkey long, l_partkey long, l_suppkey long"
    )
    expected = [
        (customer, *ranked)
        for customer, purchased in enumerate(history)
        for ranked in enumerate(get_top_products(purchased), 1)
    ]
    assert_rows_equal(recommend(purchases_df, top), expected)


def test_purchased_products_do_not_inflate_candidate_count(spark):
    # Twenty customers bought the 500 best sellers, and one bought the other 100 products.
    purchases_df = create_non_adaptive_session(spark).sql(
        """SELECT id div 500 AS o_custkey, if(id < 10000, id % 500, id) AS l_partkey, 1L AS l_suppkey
        FROM range(10100)"""
    )
    recommendations_df = recommend(purchases_df, 10)
    assert len(recommendations_df.collect()) == 210
    generated_count = sum(
        node.metrics().apply("numOutputRows").value()
        for node in find_plan_nodes(recommendations_df, "Generate")
    )
    assert 0 < generated_count < 1_000
