import math
import random
import re

import pytest

from cratebook.analytics.customers import customer_account_groups
from cratebook.analytics.networks import (
    supplier_consolidation,
    supplier_outage_reach,
    supply_network_components,
    trade_network_rank,
)
from cratebook.operators import components
from cratebook.sources.tables import PARTSUPP
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, query_duckdb, collect_rows
from tests.support.lakes import make_records, write_lake


@pytest.fixture(scope="module")
def supply_base(request, lake, tmp_path_factory) -> str:
    """Build a supplier graph: a hub with an attached chain, small random components and an isolated supplier."""
    if request.config.getoption("--scale"):
        return lake
    rng = random.Random(3)
    hub_edges = [
        (part, supplier) for part in range(20) for supplier in (7, 100 + part // 2)
    ]
    chain_edges = [
        (50 + step, supplier)
        for step in range(4)
        for supplier in (109 + step, 110 + step)
    ]
    random_edges = [
        (rng.randrange(200, 290), rng.randrange(-60, 0)) for _ in range(130)
    ]
    partsupp = make_records(
        "ps_partkey ps_suppkey",
        *hub_edges,
        *hub_edges[:3],
        *chain_edges,
        *random_edges,
        (100, 5),
    )
    return write_lake(tmp_path_factory.mktemp("supply"), {PARTSUPP: partsupp})


@pytest.fixture(scope="module")
def products_of(supply_base) -> dict[int, set[int]]:
    return brute_force.group_values_by_key(
        query_duckdb(supply_base, "SELECT ps_suppkey, ps_partkey FROM raw_partsupp")
    )


def test_supply_networks_match_connected_components(spark, supply_base, products_of):
    expected = [
        (
            supplier,
            min(component),
            len(component),
            len(set().union(*map(products_of.get, component))),
        )
        for component in brute_force.groups(products_of)
        for supplier in component
    ]
    assert_rows_equal(supply_network_components(spark, supply_base), expected)


def test_outage_reach_matches_hop_distances_from_largest_supplier(
    spark, supply_base, products_of
):
    distances = brute_force.compute_hop_distances(
        products_of, min(products_of, key=lambda key: (-len(products_of[key]), key))
    )
    expected = [
        (supplier, *distances.get(supplier, (None, 0))) for supplier in products_of
    ]
    assert_rows_equal(supplier_outage_reach(spark, supply_base), expected)


def test_consolidation_has_no_redundant_suppliers_and_is_no_larger_than_greedy(
    spark, supply_base, products_of
):
    assignments = collect_rows(supplier_consolidation(spark, supply_base))
    suppliers_by_part = brute_force.group_values_by_key(
        (part, key) for key, parts in products_of.items() for part in parts
    )
    retained = {supplier for _, _, supplier in assignments}

    assert sorted(row[:2] for row in assignments) == sorted(
        (part, len(keys)) for part, keys in suppliers_by_part.items()
    )
    assert all(supplier in suppliers_by_part[part] for part, _, supplier in assignments)
    assert all(
        any(suppliers_by_part[part] & retained == {key} for part in products_of[key])
        for key in retained
    )
    assert len(retained) <= brute_force.greedy_cover_size(products_of)


def test_set_cover_requiring_many_iterations_is_no_larger_than_greedy(spark, tmp_path):
    rng = random.Random(1)
    parts_by_supplier = {
        key: {*range(6 * key, 6 * key + 6), 10_000} for key in range(100)
    }
    parts_by_supplier |= {
        key: {*rng.sample(range(600), 6), 10_000} for key in range(100, 400)
    }
    # This chain blocks selection of all other suppliers until the supplier at its far end is selected.
    parts_by_supplier |= {
        400 + n: {10_027 - n, 10_026 - n, *range(20_000 + 8 * n, 20_008 + 8 * n)}
        for n in range(27)
    }
    partsupp = make_records(
        "ps_suppkey ps_partkey",
        *((key, part) for key, parts in parts_by_supplier.items() for part in parts),
    )
    assignments_df = supplier_consolidation(
        spark, write_lake(tmp_path, {PARTSUPP: partsupp})
    )
    assert (
        assignments_df.select("kept_suppkey").distinct().count()
        <= brute_force.greedy_cover_size(parts_by_supplier)
        == 127
    )


def test_connected_components_converge_in_logarithmic_iterations_on_long_chain(
    spark, monkeypatch
):
    length, seeds = 1000, []
    original_merge_targets = components._merge_targets

    def merge_targets_spy(edges, seed):
        seeds.append(seed)
        return original_merge_targets(edges, seed)

    monkeypatch.setattr(components, "_merge_targets", merge_targets_spy)
    chain_df = spark.range(length).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS link"
    )
    assert_rows_equal(
        components.assign_connected_components(chain_df, "member", "link"),
        [(member, 0) for member in range(length)],
    )
    assert len(seeds) <= math.log2(length)


def test_trade_rank_matches_weighted_pagerank(spark, lake):
    edges = query_duckdb(
        lake,
        """SELECT o_custkey, l_suppkey, count(*) FROM current_lines JOIN current_orders ON o_orderkey = l_orderkey
        WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY ALL""",
    )
    ranks = brute_force.page_rank(
        {
            (("customer", customer), ("supplier", supplier)): n
            for customer, supplier, n in edges
        }
    )
    assert_rows_equal(
        trade_network_rank(spark, lake),
        [(*node, *metrics) for node, metrics in ranks.items()],
    )


def test_accounts_are_grouped_by_phone_or_address(spark, lake):
    contacts = []
    for key, phone, address in query_duckdb(
        lake, "SELECT c_custkey, c_phone, c_address FROM current_customers"
    ):
        digits = re.sub("[^0-9]", "", phone or "")
        normalized_address = (address or "").strip(" ").lower()
        contacts += [
            (key, ("phone", digits) if len(digits) >= 7 else None),
            (key, normalized_address or None),
        ]
    groups = brute_force.groups(brute_force.group_values_by_key(contacts))
    assert_rows_equal(
        customer_account_groups(spark, lake),
        [(key, min(group), len(group)) for group in groups for key in group],
    )
