"""Evaluate models on held-out sample data and check for data leakage with synthetic lakes."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from cratebook.models.anomalies import order_anomaly_scores
from cratebook.models.churn import customer_churn_model
from cratebook.models.forecast import monthly_orders_forecast
from cratebook.models.outcomes import (
    delivery_days_model,
    late_delivery_model,
    return_risk_model,
)
from cratebook.models.recommendations import part_recommendations
from cratebook.models.segments import (
    FEATURES,
    assign_clusters,
    customer_behaviour_clusters,
)
from cratebook.sources.tables import CUSTOMER, LINEITEM, NATION, ORDERS
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, query_duckdb, collect_rows
from tests.support.lakes import (
    make_lineitems,
    make_records,
    sample_lake_path,
    write_lake,
)

CUTOFF = date(2024, 1, 1)
WAS_RETURNED = "if(l_returnflag IN ('A', 'R', 'N'), l_returnflag = 'R', NULL)"
PURCHASES_SQL = """SELECT DISTINCT o_custkey, l_partkey FROM current_lines JOIN current_orders ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND o_orderdate {} DATE '2024-01-01'"""


@pytest.fixture(scope="module")
def sample(request) -> str:
    return sample_lake_path(request.config.getoption("--scale") or "sf0.01")


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    negative_scores = np.sort(scores[~labels])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negative_scores)


def test_delivery_days_mae_beats_training_median_baseline(spark, sample):
    scored_rows = collect_rows(delivery_days_model(spark, sample))
    days_expr = (
        "CASE WHEN l_receiptdate >= l_shipdate THEN l_receiptdate - l_shipdate END"
    )
    [(median,)] = query_duckdb(
        sample,
        f"SELECT median({days_expr}) FROM current_lines WHERE l_receiptdate < '{CUTOFF}'",
    )
    expected = query_duckdb(
        sample,
        f"SELECT l_orderkey, l_linenumber, {days_expr} FROM current_lines WHERE l_shipdate >= '{CUTOFF}'",
    )
    actual, predicted = np.array(
        [row[2:] for row in scored_rows if row[2] is not None]
    ).T

    assert_rows_equal([row[:3] for row in scored_rows], expected)
    assert all(0 <= row[3] < math.inf for row in scored_rows)
    assert np.abs(actual - predicted).mean() / np.abs(actual - median).mean() <= 0.65


@pytest.mark.parametrize(
    "job, label, scored_from, least_area, calibration",
    [
        (
            late_delivery_model,
            "l_receiptdate > l_commitdate",
            "o_orderdate",
            0.72,
            0.06,
        ),
        (return_risk_model, WAS_RETURNED, "l_receiptdate", 0.68, 0.03),
    ],
    ids=["late", "returned"],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample, job, label, scored_from, least_area, calibration
):
    scored_rows = collect_rows(job(spark, sample))
    labels_sql = f"""SELECT l_orderkey, l_linenumber, {label} FROM current_lines
        LEFT JOIN current_orders ON o_orderkey = l_orderkey WHERE {scored_from} >= '{CUTOFF}'"""
    labels, probabilities = np.array(
        [row[2:] for row in scored_rows if row[2] is not None]
    ).T

    assert_rows_equal(
        [row[:3] for row in scored_rows], query_duckdb(sample, labels_sql)
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)
    assert area_under_curve(labels == 1, probabilities) >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= calibration


@pytest.mark.parametrize(
    "job, hidden",
    [
        (delivery_days_model, ["l_receiptdate", "l_returnflag", "l_linestatus"]),
        (
            late_delivery_model,
            ["l_shipdate", "l_receiptdate", "l_returnflag", "l_linestatus"],
        ),
        (return_risk_model, ["l_returnflag"]),
    ],
    ids=["days", "late", "returned"],
)
def test_saved_model_reproduces_scores_with_outcomes_masked(
    spark, awkward_tables, awkward_lake, tmp_path, job, hidden
):
    out_dir = str(tmp_path / "out")
    masked_tables = {
        **awkward_tables,
        LINEITEM: [row | dict.fromkeys(hidden) for row in awkward_tables[LINEITEM]],
    }
    scored_df = job(spark, awkward_lake, out_dir)
    rescored_df = job(
        spark, write_lake(tmp_path / "blinded", masked_tables), out_dir, retrain=False
    )
    assert_rows_equal(
        rescored_df.drop(scored_df.columns[2]),
        collect_rows(scored_df.drop(scored_df.columns[2])),
    )


def test_scoring_without_saved_model_raises(spark, awkward_lake, out_dir):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        return_risk_model(spark, awkward_lake, out_dir, retrain=False)


def test_clusters_are_compact_and_match_nearest_centroid(spark, sample):
    rows = collect_rows(customer_behaviour_clusters(spark, sample))
    features_sql = """SELECT o_custkey, max(max(o_orderdate)) OVER () - max(o_orderdate), ln(1 + count(*)),
        ln(1 + coalesce(sum(o_totalprice) FILTER (o_totalprice > 0), 0))
        FROM current_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey"""
    assert_rows_equal([row[:4] for row in rows], query_duckdb(sample, features_sql))

    points, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    assert set(clusters) == set(range(5))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() / (points**2).sum() <= 0.3


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_customers_with_identical_features_share_cluster(spark, distinct):
    rows = [(key, max(0, key - 60 + distinct), 1.0, 0.0) for key in range(60)]
    features_df = spark.createDataFrame(
        rows, "o_custkey long, recency_days int, log_orders double, log_spend double"
    )
    assignments = set(
        collect_rows(assign_clusters(features_df, 5), *FEATURES, "cluster")
    )
    assert len(assignments) == distinct
    assert {row[-1] for row in assignments} == set(range(min(distinct, 5)))


def test_recommendations_return_ten_unpurchased_products_when_available(spark, lake):
    history = brute_force.group_values_by_key(
        query_duckdb(lake, PURCHASES_SQL.format("<"))
    )
    catalogue = set().union(*history.values())
    rows = collect_rows(part_recommendations(spark, lake))
    ranks, products = (
        brute_force.group_values_by_key((row[0], row[column]) for row in rows)
        for column in (1, 2)
    )

    assert len(rows) == sum(
        min(10, len(catalogue - purchased)) for purchased in history.values()
    )
    for customer, recommended in products.items():
        assert recommended <= catalogue - history[customer]
        assert ranks[customer] == set(range(1, len(recommended) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, scale):
    sample = sample_lake_path(scale)
    history, holdout = (
        brute_force.group_values_by_key(query_duckdb(sample, PURCHASES_SQL.format(op)))
        for op in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        for customer, purchased in history.items()
    }
    recommended = brute_force.group_values_by_key(
        collect_rows(part_recommendations(spark, sample), "o_custkey", "l_partkey")
    )

    def count_hits(recommendations: dict) -> int:
        return sum(
            not holdout.get(customer, set()).isdisjoint(products)
            for customer, products in recommendations.items()
        )

    assert count_hits(recommended) / count_hits(baseline) >= (
        1.3 if len(history) >= 2000 else 1
    )


def test_forecast_beats_prior_year_mean_baseline(spark, sample):
    rows = collect_rows(monthly_orders_forecast(spark, sample))
    expected_sql = """SELECT n_nationkey, month, count(*) FILTER (strftime(o_orderdate, '%Y-%m') = month),
        count(*) FILTER (o_orderdate BETWEEN '2023-07-01' AND '2024-06-30') / 12
        FROM (SELECT n_nationkey, printf('2024-%02d', unnest(range(7, 13))) AS month FROM raw_nation)
        LEFT JOIN current_customers ON c_nationkey = n_nationkey LEFT JOIN current_orders ON o_custkey = c_custkey
        GROUP BY n_nationkey, month"""
    assert_rows_equal([row[:4] for row in rows], query_duckdb(sample, expected_sql))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() / np.abs(baseline - actual).sum() <= (
        0.7 if actual.sum() >= 5000 else 1
    )


def test_forecast_extrapolates_seasonal_trend_without_leakage(spark, tmp_path):
    order_dates = [
        date(year, month, 1)
        for year in (2021, 2022, 2023)
        for month in (7, 11, 11)
        for _ in range(year - 2020)
    ]
    tables = {
        NATION: make_records("n_nationkey n_name", (0, "BUSY"), (1, "IDLE")),
        CUSTOMER: make_records("c_custkey c_nationkey", (1, 0)),
        ORDERS: [
            {"o_orderkey": key, "o_custkey": 1, "o_orderdate": day}
            for key, day in enumerate([*order_dates, *[date(2024, 8, 1)] * 50, None])
        ],
    }
    forecast_df = monthly_orders_forecast(spark, write_lake(tmp_path, tables)).filter(
        "forecast_orders > 0"
    )
    expected = [(0, "2024-07", 4.0), (0, "2024-11", 8.0)]
    assert_rows_equal(
        forecast_df.select("n_nationkey", "o_month", "forecast_orders"), expected
    )


def test_forecast_gives_older_years_lower_nonzero_weight(spark, tmp_path):
    order_dates = [
        date(2018, 7, 1),
        *(date(year, 11, 1) for year in range(2019, 2023)),
        date(2023, 12, 1),
    ]
    tables = {
        NATION: make_records("n_nationkey n_name", (0, "BUSY")),
        CUSTOMER: make_records("c_custkey c_nationkey", (1, 0)),
        ORDERS: [
            {"o_orderkey": key, "o_custkey": 1, "o_orderdate": day}
            for key, day in enumerate(order_dates)
        ],
    }
    forecast = dict(
        collect_rows(
            monthly_orders_forecast(spark, write_lake(tmp_path, tables)),
            "o_month",
            "forecast_orders",
        )
    )
    assert 0 < forecast["2024-07"] < forecast["2024-12"] / 2


def test_forecast_beats_prior_year_mean_baseline_on_large_lake(spark):
    rows = collect_rows(monthly_orders_forecast(spark, sample_lake_path("sf0.1")))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() <= 0.7 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize("scale, lead_over_idleness", [("sf0.01", 0), ("sf0.1", 0.01)])
def test_churn_model_beats_recency_baseline_and_is_calibrated(
    spark, scale, lead_over_idleness
):
    rows = collect_rows(customer_churn_model(spark, sample_lake_path(scale)))
    expected_sql = """SELECT o_custkey, DATE '2024-07-01' - max(o_orderdate) FILTER (o_orderdate < '2024-07-01') AS idle,
        count(*) FILTER (o_orderdate BETWEEN '2024-07-01' AND '2024-12-31') = 0
        FROM current_orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey HAVING idle IS NOT NULL"""
    assert_rows_equal(
        [row[:3] for row in rows], query_duckdb(sample_lake_path(scale), expected_sql)
    )

    _, recency, churned, probability = map(np.array, zip(*rows, strict=True))
    model_auc, recency_auc = (
        np.mean(np.sign(s[churned, None] - s[~churned]) + 1) / 2
        for s in (probability, recency)
    )
    assert model_auc >= max(0.78, recency_auc + lead_over_idleness)
    assert abs(probability.mean() - churned.mean()) <= 0.1


def test_churn_scores_ignore_future_orders_and_match_after_model_reload(
    spark, tmp_path, out_dir
):
    history = [
        (key, date(2022 + month // 12, month % 12 + 1, 1))
        for key in range(1, 31)
        for month in range(key)
    ]

    def score_customers(lake_name: str, orders: list[tuple], retrain: bool) -> dict:
        rows = make_records(
            "o_orderkey o_custkey o_orderdate",
            *((key, *order) for key, order in enumerate(orders)),
        )
        scored_df = customer_churn_model(
            spark,
            write_lake(tmp_path / lake_name, {ORDERS: rows}),
            out_dir,
            retrain=retrain,
        )
        return dict(collect_rows(scored_df, "o_custkey", "churn_probability"))

    expected = score_customers("past", history, retrain=True)
    assert score_customers("saved", history, retrain=False) == expected
    assert score_customers(
        "future", [*history, (1, date(2024, 7, 1))], retrain=True
    ) == pytest.approx(expected, abs=1e-6)


def test_missing_total_ranks_first_and_normal_orders_have_no_anomaly_reason(
    spark, tmp_path
):
    orders = make_records(
        "o_orderkey o_custkey o_totalprice",
        *((key, 1, None if key == 92 else 10.0) for key in range(100)),
    )
    lake = write_lake(
        tmp_path,
        {ORDERS: orders, LINEITEM: make_lineitems("l_extendedprice", *[(10.0,)] * 100)},
    )
    flagged_df = order_anomaly_scores(spark, lake).filter("reason IS NOT NULL")
    assert_rows_equal(
        flagged_df.select("o_orderkey", "review_rank", "reason"),
        [(92, 1, "total missing")],
    )


def test_anomaly_scores_use_per_customer_baseline(spark, tmp_path):
    def make_order(
        key: int,
        customer: int | None,
        quantity: float,
        total: float | None = None,
        discount: float = 0.0,
    ) -> tuple:
        order = {
            "o_orderkey": key,
            "o_custkey": customer,
            "o_totalprice": total or quantity * 10,
        }
        lineitem = {
            "l_quantity": quantity,
            "l_extendedprice": quantity * 10,
            "l_discount": discount,
        }
        return order, {"l_orderkey": key, "l_linenumber": 1, **lineitem}

    small_orders = [make_order(key, 1, 2.0 + key % 3) for key in range(200)]
    large_orders = [make_order(key, 2, 2000.0 + key) for key in range(200, 400)]
    anomalies = [
        make_order(901, 1, 2300.0),
        make_order(902, 2, 2300.0, total=2_300_000.0),
        make_order(903, 1, 3.0, discount=5.0),
    ]
    orders, lineitems = zip(
        *small_orders,
        *large_orders,
        *anomalies,
        make_order(904, None, 3.0),
        strict=True,
    )
    lake = write_lake(
        tmp_path, {ORDERS: [*orders, orders[0]], LINEITEM: list(lineitems)}
    )

    ranked = order_anomaly_scores(spark, lake).orderBy("review_rank").collect()
    assert [row.review_rank for row in ranked] == list(range(1, len(orders) + 1))
    assert {row.o_orderkey for row in ranked[:3]} == {901, 902, 903}
    assert {row.o_orderkey: row.reason for row in ranked}[902] == "header_vs_lines high"


def test_outlier_does_not_mask_another_for_same_customer(spark, tmp_path):
    totals = dict.fromkeys(range(300), 100.0) | {0: -100.0, 1: 10_000.0, 50: 900.0}
    orders = make_records(
        "o_orderkey o_custkey o_totalprice",
        *((key, key // 10, total) for key, total in totals.items()),
    )
    ranked = (
        order_anomaly_scores(spark, write_lake(tmp_path, {ORDERS: orders}))
        .orderBy("review_rank")
        .take(3)
    )
    assert [row.o_orderkey for row in ranked] == [0, 1, 50]


def test_invalid_totals_rank_in_top_one_percent(spark, sample):
    invalid_totals_sql = """SELECT o_orderkey FROM current_orders JOIN current_lines ON l_orderkey = o_orderkey
        GROUP BY o_orderkey, o_totalprice
        HAVING sum(l_extendedprice) > 0 AND (o_totalprice <= 0 OR o_totalprice > 50 * sum(l_extendedprice))"""
    ranks = dict(
        collect_rows(order_anomaly_scores(spark, sample), "o_orderkey", "review_rank")
    )
    assert (
        max(
            (ranks[key] for (key,) in query_duckdb(sample, invalid_totals_sql)),
            default=0,
        )
        <= len(ranks) / 100
    )
