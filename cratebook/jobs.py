"""Every job by name. A job takes a session and the raw layer's location, and returns its result."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cratebook.analytics import (
    customers,
    inventory,
    logistics,
    networks,
    pricing,
    products,
    sales,
    samples,
    sourcing,
)
from cratebook.ingest import (
    changes,
    compaction,
    deliveries,
    erasure,
    history,
    price_lists,
    smoke,
)
from cratebook.marts import (
    batch,
    refresh,
    reports,
    restatement,
    scorecard,
    star,
    upkeep,
    wide,
)
from cratebook.models import (
    anomalies,
    churn,
    forecast,
    outcomes,
    recommendations,
    segments,
    sourcing_plan,
)
from cratebook.plans import drilldowns
from cratebook.quality import keys, lines, profile, reconciliation, volumes
from cratebook.streaming import change_feed, customer_feed, line_feed, order_feed

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        reports.lineitems_report,
        reports.orders_report,
        reports.customers_report,
        reports.suppliers_report,
        reports.parts_report,
        batch.report_batch,
        upkeep.declare_marts,
        upkeep.lineitems_report_versions,
        refresh.orders_report_incremental,
        refresh.lineitems_report_upsert,
        restatement.orders_mart_restatement,
        wide.order_lines_wide,
        star.warehouse_star_load,
        scorecard.nation_scorecard,
        smoke.sample_copy,
        price_lists.offers_stage_load,
        deliveries.load_order_deliveries,
        changes.orders_change_merge,
        compaction.lineitems_compaction,
        history.customer_history,
        erasure.dormant_customer_erasure,
        profile.raw_column_profile,
        profile.code_value_census,
        profile.exact_amount_medians,
        profile.approx_heavy_keys,
        keys.join_key_audit,
        keys.repeated_key_audit,
        lines.lineitems_quarantine,
        lines.unit_price_outliers,
        reconciliation.order_line_reconciliation,
        reconciliation.orders_mart_reconciliation,
        reconciliation.late_arrival_profile,
        volumes.load_volume_audit,
        sales.orders_report_point_in_time,
        sales.orders_geography_rollup,
        sales.orders_monthly_trend,
        sales.top_customers_per_nation,
        customers.customer_order_summary,
        customers.customer_cohort_retention,
        customers.customer_balance_ranks,
        customers.customer_account_groups,
        customers.approx_active_customers,
        logistics.order_fulfilment_by_priority,
        logistics.nation_trade_flows,
        logistics.supplier_delivery_scorecard,
        logistics.delivery_days_percentiles,
        logistics.goods_in_transit_daily,
        products.returns_by_type_container,
        products.parts_abc_classes,
        products.approx_line_value_quantiles,
        products.parts_bought_together,
        products.frequent_part_kits,
        sourcing.margin_by_supplier_nation,
        sourcing.cheapest_offer_per_part,
        sourcing.supplier_concentration,
        pricing.revenue_bridge,
        pricing.supply_cost_index,
        inventory.stock_cover,
        inventory.reorder_points,
        inventory.open_demand_allocation,
        networks.supply_network_components,
        networks.supplier_outage_reach,
        networks.trade_network_rank,
        networks.supplier_consolidation,
        samples.orders_stratified_sample,
        order_feed.stream_orders_report,
        order_feed.stream_order_shipment_match,
        order_feed.stream_order_bursts,
        line_feed.stream_lineitems_ingest,
        line_feed.stream_order_line_progress,
        line_feed.stream_shipping_windows,
        customer_feed.stream_customer_balances,
        change_feed.stream_order_changes,
        change_feed.stream_hourly_change_counts,
        outcomes.delivery_days_model,
        outcomes.late_delivery_model,
        outcomes.return_risk_model,
        churn.customer_churn_model,
        segments.customer_behaviour_clusters,
        recommendations.part_recommendations,
        forecast.monthly_orders_forecast,
        anomalies.order_anomaly_scores,
        sourcing_plan.backlog_sourcing_plan,
        drilldowns.orders_with_customers,
        drilldowns.offers_with_products,
        drilldowns.order_completeness,
        drilldowns.customers_per_segment,
        drilldowns.prices_per_priority,
        drilldowns.statuses_per_priority,
        drilldowns.order_months,
        drilldowns.line_amounts,
        drilldowns.median_discount_per_order,
        drilldowns.delivery_days_per_order,
        drilldowns.order_values_by_key,
    )
}
