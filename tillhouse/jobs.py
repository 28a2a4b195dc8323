"""Registry of the jobs that read a directory of input tables, keyed by name for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import closing
from tillhouse.baskets import affinity
from tillhouse.ingest import deliveries, profile
from tillhouse.learning import (
    categories,
    outlook,
    recommendations,
    segments,
    store_forecast,
    suspicious,
)
from tillhouse.models import jobs as models
from tillhouse.plans import (
    build,
    database,
    history,
    keyed_star,
    merges,
    monthly_fact,
    restatement,
)
from tillhouse.quality import arrivals, audits, data_tests, duplicates
from tillhouse.reports import customers, orders, periods, products, stores
from tillhouse.sketches import customers as customer_sketches
from tillhouse.sketches import monthly as monthly_sketches
from tillhouse.streaming import deliveries as delivery_streams
from tillhouse.streaming import sales as sales_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        build.raw_ready,
        build.warehouse_build,
        database.jdbc_warehouse_refresh,
        models.stg_customers,
        models.stg_products,
        models.stg_stores,
        models.stg_sales_transaction,
        models.dim_customer,
        models.dim_product,
        models.dim_store,
        models.fact_sales,
        models.customer_features,
        models.daily_sales_kpi,
        models.daily_store_sales,
        deliveries.delivery_header_check,
        deliveries.delivery_bad_records,
        deliveries.delivery_verdicts,
        deliveries.ingest_sales_deliveries,
        profile.ingest_profile,
        arrivals.resent_deliveries,
        arrivals.delivery_lateness,
        arrivals.refresh_impact,
        data_tests.model_data_tests,
        audits.dimension_key_audit,
        audits.sales_reconciliation,
        audits.transaction_conflicts,
        duplicates.duplicate_customer_groups,
        duplicates.person_features,
        merges.customer_upsert,
        merges.customer_refresh_diff,
        merges.sales_merge,
        restatement.kpi_restatement,
        monthly_fact.fact_sales_by_month,
        history.product_history,
        history.customer_features_backfill,
        keyed_star.surrogate_key_star,
        periods.monthly_sales_kpi,
        periods.rolling_sales_kpi,
        periods.same_store_growth,
        periods.price_volume_bridge,
        stores.top_stores_per_day,
        stores.geography_sales_rollup,
        stores.store_sales_anomalies,
        stores.store_silent_spells,
        products.category_monthly_sales,
        products.category_sales_as_sold,
        products.top_products_per_store,
        products.product_abc_classes,
        products.list_price_discounts,
        products.promotion_uplift,
        products.price_elasticity,
        customers.rfm_scores,
        customers.signup_cohort_retention,
        customers.monthly_customer_movement,
        customers.purchase_intervals,
        customers.customer_preferences,
        customers.customer_group_sales,
        orders.order_value_distribution,
        orders.return_matching,
        affinity.product_pair_affinity,
        affinity.frequent_itemsets,
        affinity.product_centrality,
        delivery_streams.stream_ingest_sales,
        delivery_streams.stream_customer_upsert,
        sales_streams.stream_fact_sales,
        sales_streams.stream_distinct_sales,
        sales_streams.stream_daily_sales_kpi,
        sales_streams.stream_daily_store_sales,
        sales_streams.stream_customer_features,
        customer_sketches.approx_unique_customers,
        customer_sketches.approx_store_overlap,
        monthly_sketches.approx_order_value_quantiles,
        monthly_sketches.approx_frequent_products,
        segments.customer_segments,
        outlook.churn_scores,
        outlook.customer_spend_forecast,
        store_forecast.store_sales_forecast,
        recommendations.product_recommendations,
        categories.product_category_prediction,
        suspicious.suspicious_transactions,
    )
}

# Variants of the same jobs whose results do not depend on the run date.
CLOSING_JOBS = {name: getattr(closing, name, job) for name, job in JOBS.items()}
