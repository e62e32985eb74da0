"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler or a notebook calls.  Model jobs return
the model as a lazy DataFrame; mart jobs store the mart (fully replacing the
previous version) and return the stored table.  Analyses of marts compute them from
the raw tables, or read those that an earlier build stored in the folder ``stored``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    allocation, analyses, approx, catalog, cities, customers, geo, graph, integrity, learning, quality, recommend, reviews, sellers,
    trends,
)
from marketlens.plans import build
from marketlens.plans.models import Models
from marketlens.sources import tables
from marketlens.sources.tables import RawTables
from marketlens.plans.storage import store_table, table_path


# --- staging and intermediate models -------------------------------------------------------

def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    """Raw orders with IDs and status verbatim and the five lifecycle timestamps typed."""
    return Models(spark, location).stg_orders


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    """Raw customer records with address fields renamed, text verbatim."""
    return Models(spark, location).stg_customers


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Raw order items with item number, shipping limit, price and freight typed."""
    return Models(spark, location).stg_order_items


def stg_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Raw payment records with sequence, instalments and value typed."""
    return Models(spark, location).stg_order_payments


def stg_order_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Raw reviews with score and dates typed and comment text untouched."""
    return Models(spark, location).stg_order_reviews


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    """Raw products with counts as integers and measures as exact decimals."""
    return Models(spark, location).stg_products


def stg_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Raw sellers with address fields renamed."""
    return Models(spark, location).stg_sellers


def stg_geolocation(spark: SparkSession, location: str) -> DataFrame:
    """Raw geolocation points with coordinates as exact decimals."""
    return Models(spark, location).stg_geolocation


def stg_product_category_translations(spark: SparkSession, location: str) -> DataFrame:
    """The category translation lookup with its columns renamed."""
    return Models(spark, location).stg_product_category_translations


def int_orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    """One row per order with buyer, item totals and payment totals."""
    return Models(spark, location).int_orders_enriched


def int_customer_lifetime(spark: SparkSession, location: str) -> DataFrame:
    """One row per person with order count, lifetime value and first and last order."""
    return Models(spark, location).int_customer_lifetime


def int_delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Orders that reached the customer, with signed delivery durations."""
    return Models(spark, location).int_delivery_performance


# --- marts: stored, then read back ---------------------------------------------------------

def _store_mart(spark: SparkSession, location: str, name: str, df: DataFrame) -> DataFrame:
    return store_table(df, table_path(spark, location, "marts", name))


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    """Order fact mart, stored as a new version and read back."""
    return _store_mart(spark, location, "fct_orders", Models(spark, location).fct_orders)


def fct_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Review fact mart built from the stored order facts, stored and read back."""
    stored_orders = fct_orders(spark, location)
    models = Models(spark, location, stored_fct_orders=stored_orders)
    return _store_mart(spark, location, "fct_reviews", models.fct_reviews)


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Customer dimension (one address and lifetime metrics per person), stored and read back."""
    return _store_mart(spark, location, "dim_customers", Models(spark, location).dim_customers)


def dim_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Seller dimension with delivered-order sales, stored and read back."""
    return _store_mart(spark, location, "dim_sellers", Models(spark, location).dim_sellers)


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Product dimension with English category and sales of any status, stored and read back."""
    return _store_mart(spark, location, "dim_products", Models(spark, location).dim_products)


# --- analyses ------------------------------------------------------------------------------

def monthly_state_revenue(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Delivered revenue, orders and rounded delivery means per purchase month and state."""
    return analyses.monthly_state_revenue(Models(spark, location, stored=stored).fct_orders)


def state_revenue(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Orders and payment total per customer state, all statuses."""
    return analyses.state_revenue(Models(spark, location, stored=stored).fct_orders)


def top_sellers(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """The 20 sellers with the highest delivered revenue."""
    return analyses.top_sellers(Models(spark, location, stored=stored).dim_sellers)


def category_sales(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Products, units, revenue and freight per English category."""
    return analyses.category_sales(Models(spark, location, stored=stored).dim_products)


def delivery_times(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Count, mean, minimum and maximum delivery durations per customer state."""
    return analyses.delivery_times(Models(spark, location, stored=stored).fct_orders)


def delivery_punctuality(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Each order with a known margin labelled early, on time or late."""
    return analyses.delivery_punctuality(Models(spark, location, stored=stored).fct_orders)


def review_score_drivers(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Per review score: reviews, mean delivery days, margin and order value."""
    return analyses.review_score_drivers(Models(spark, location, stored=stored).fct_reviews)


def top_customers(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """The 20 people with the highest lifetime value, flagged when repeat buyers."""
    return analyses.top_customers(Models(spark, location, stored=stored).dim_customers)


def seller_state_revenue(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Sellers, active sellers, delivered revenue and units per seller state."""
    return analyses.seller_state_revenue(Models(spark, location, stored=stored).dim_sellers)


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose payments differ from item price plus freight."""
    return analyses.payment_reconciliation(Models(spark, location).int_orders_enriched)


def payment_type_mix(spark: SparkSession, location: str) -> DataFrame:
    """Records, orders, value, value share and mean instalments per payment type."""
    return analyses.payment_type_mix(Models(spark, location).stg_order_payments)


def order_status_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Orders per purchase month and status with each status's share of the month."""
    return analyses.order_status_funnel(Models(spark, location).stg_orders)


def weekday_hour_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders per ISO weekday and hour of purchase."""
    return analyses.weekday_hour_orders(Models(spark, location).stg_orders)


def review_response_times(spark: SparkSession, location: str) -> DataFrame:
    """Per review score: answered reviews and mean and maximum hours to answer."""
    return analyses.review_response_times(Models(spark, location).stg_order_reviews)


def review_comment_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per review score: reviews with a title or message and mean message length."""
    return analyses.review_comment_coverage(Models(spark, location).stg_order_reviews)


def seller_shipping_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Per seller: items handed to the carrier and how many after the shipping limit."""
    m = Models(spark, location)
    return analyses.seller_shipping_compliance(m.stg_order_items, m.stg_orders)


def monthly_revenue_growth(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Delivered revenue per month, running total and growth on the previous month."""
    return analyses.monthly_revenue_growth(Models(spark, location, stored=stored).fct_orders)


# --- data quality --------------------------------------------------------------------------

def check_unique(spark: SparkSession, location: str, model: str = "stg_order_reviews", column: str = "review_id") -> DataFrame:
    """Uniqueness assertion on one column of one model (default: review IDs of staged reviews)."""
    return quality.check_unique(Models(spark, location).model(model), column)


def check_not_null(spark: SparkSession, location: str, model: str = "stg_products", column: str = "category_name") -> DataFrame:
    """Not-null assertion on one column of one model (default: category of staged products)."""
    return quality.check_not_null(Models(spark, location).model(model), column)


def check_accepted_values(spark: SparkSession, location: str, model: str = "stg_orders", column: str = "order_status",
                          values=quality.ORDER_STATUSES) -> DataFrame:
    """Accepted-values assertion on one column (default: order status against the eight statuses)."""
    return quality.check_accepted_values(Models(spark, location).model(model), column, values)


# --- raw-table checks ----------------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """Orphan references between the raw tables."""
    return integrity.referential_integrity_report(RawTables(spark, location))


# Freshness thresholds and reference time of the scheduled freshness check.
FRESHNESS_AS_OF = "2018-10-18 00:00:00"
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def source_freshness(spark: SparkSession, location: str, as_of: str = FRESHNESS_AS_OF,
                     warn_after_hours: float = FRESHNESS_WARN_HOURS,
                     error_after_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Latest order purchase and review answer in the raw tables, with their age and status."""
    raw = RawTables(spark, location)
    return integrity.source_freshness(
        {"market_orders": (raw["market_orders"], "order_purchase_timestamp"),
         "order_reviews": (raw["order_reviews"], "review_answer_timestamp")},
        as_of, warn_after_hours, error_after_hours,
    )


# --- geography -----------------------------------------------------------------------------

def zip_centroids(spark: SparkSession, location: str) -> DataFrame:
    """One centre per zip prefix from its distinct in-country points."""
    return geo.zip_centroids(Models(spark, location).stg_geolocation)


def order_distance(spark: SparkSession, location: str) -> DataFrame:
    """Great-circle distance between each order's buyer and each of its sellers."""
    m = Models(spark, location)
    return geo.order_distance(m.stg_orders, m.stg_customers, m.stg_order_items, m.stg_sellers,
                              geo.zip_centroids(m.stg_geolocation))


# --- customers -----------------------------------------------------------------------------

def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Share of each first-order-month cohort ordering again in later months."""
    return customers.customer_cohort_retention(Models(spark, location).int_orders_enriched)


def repeat_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Days between each repeat order and the person's previous order."""
    return customers.repeat_purchase_gaps(Models(spark, location).int_orders_enriched)


def latest_order_time(models: Models):
    """Latest purchase time over all orders (a single value)."""
    return models.int_orders_enriched.agg(F.max("ordered_at")).first()[0]


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every person."""
    m = Models(spark, location)
    return customers.customer_rfm_scores(m.dim_customers, latest_order_time(m))


# --- sellers and categories ----------------------------------------------------------------

def seller_revenue_pareto(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Sellers ranked by delivered revenue with their cumulative share."""
    return sellers.seller_revenue_pareto(Models(spark, location, stored=stored).dim_sellers)


def dim_cities(spark: SparkSession, location: str) -> DataFrame:
    """Store the city dimension, in place of its earlier version, and return it."""
    m = Models(spark, location)
    found = cities.dim_cities(m.stg_customers, m.stg_sellers, m.stg_geolocation, m.stg_orders)
    return store_table(found, table_path(spark, location, "marts", "dim_cities"))


def review_complaint_words(spark: SparkSession, location: str) -> DataFrame:
    """Which words low-scored reviews use more often than others."""
    return reviews.complaint_words(Models(spark, location).stg_order_reviews)


def time_to_second_order(spark: SparkSession, location: str) -> DataFrame:
    """Share of people still without a second order after so many days."""
    return customers.time_to_second_order(Models(spark, location).int_orders_enriched)


def unusual_order_days(spark: SparkSession, location: str) -> DataFrame:
    """Days on which a state's orders break from its weekly pattern."""
    m = Models(spark, location)
    return trends.unusual_order_days(m.stg_orders, m.stg_customers)


def nearest_sellers(spark: SparkSession, location: str) -> DataFrame:
    """The five sellers nearest to each zip where buyers live."""
    m = Models(spark, location)
    return geo.nearest_sellers(m.stg_customers, m.dim_sellers, m.stg_sellers, geo.zip_centroids(m.stg_geolocation))


def seller_response_to_low_reviews(spark: SparkSession, location: str) -> DataFrame:
    """How soon each seller's next delivery follows a low review."""
    m = Models(spark, location)
    return sellers.response_to_low_reviews(m.stg_order_reviews, m.stg_order_items, m.stg_orders)


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Per seller: delivered orders and revenue, late share and review score."""
    m = Models(spark, location)
    return sellers.seller_scorecard(m.dim_sellers, m.stg_order_items, m.stg_orders, m.fct_orders, m.fct_reviews)


def state_delivery_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Delivery speed and lateness between seller and customer states."""
    m = Models(spark, location)
    return sellers.state_delivery_matrix(m.stg_order_items, m.stg_sellers, m.fct_orders)


def freight_ratio_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Freight relative to price per English category."""
    m = Models(spark, location)
    return catalog.freight_ratio_by_category(m.stg_order_items, m.dim_products)


def category_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units, orders and revenue per purchase month and English category."""
    m = Models(spark, location)
    return catalog.category_monthly_sales(m.stg_order_items, m.stg_orders, m.dim_products)


def category_pair_copurchase(spark: SparkSession, location: str) -> DataFrame:
    """Orders holding both categories, for every pair of categories bought together."""
    m = Models(spark, location)
    return catalog.category_pair_copurchase(m.stg_order_items, m.dim_products)


def product_copurchase_components(spark: SparkSession, location: str) -> DataFrame:
    """Connected components of the bought-together product graph."""
    m = Models(spark, location)
    return graph.product_copurchase_components(m.stg_products, m.stg_order_items)


# --- approximate aggregates ----------------------------------------------------------------

def approx_distinct_buyers_by_month_state(spark: SparkSession, location: str) -> DataFrame:
    """Orders and approximate distinct buyers per month and state."""
    return approx.approx_distinct_buyers_by_month_state(Models(spark, location).int_orders_enriched)


def approx_delivery_quantiles(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    return approx.approx_delivery_quantiles(Models(spark, location, stored=stored).fct_orders)


def approx_frequent_products(spark: SparkSession, location: str) -> DataFrame:
    """Products holding at least half a percent of all units sold."""
    return approx.approx_frequent_products(Models(spark, location).stg_order_items)


def approx_distinct_buyers_per_seller(spark: SparkSession, location: str) -> DataFrame:
    """Items and approximate distinct buyers per seller."""
    m = Models(spark, location)
    return approx.approx_distinct_buyers_per_seller(m.stg_order_items, m.stg_orders, m.stg_customers)


# --- build, publish and quality runs -------------------------------------------------------

def scan_source(spark: SparkSession, location: str, source: str = "market_orders") -> DataFrame:
    """A declared raw source read unchanged (default: the raw orders)."""
    return tables.scan_source(spark, location, source)


def publish_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the staging and intermediate models as views; report their row counts."""
    return build.publish_views(spark, location)


def write_marts(spark: SparkSession, location: str) -> DataFrame:
    """Store the five marts as new versions; report their stored row counts."""
    return build.write_marts_report(spark, location)


def model_build_run(spark: SparkSession, location: str) -> DataFrame:
    """Full build: publish the views, store the marts, report the mart row counts."""
    return build.model_build_run(spark, location)


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """All 61 declared assertions over freshly built models."""
    return build.quality_report(spark, location)


def staging_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """The 26 assertions declared on the staging models."""
    return build.staging_quality_report(spark, location)


def marts_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """The 22 assertions declared on the marts, after storing them."""
    return build.marts_quality_report(spark, location)


def model_quality_check(spark: SparkSession, location: str, model: str = "stg_order_reviews") -> DataFrame:
    return build.model_quality_check(spark, location, model)


# --- learned models ------------------------------------------------------------------------

def review_low_score_model(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each held-out review is low, from a logistic regression."""
    m = Models(spark, location)
    return learning.review_low_score_model(m.fct_reviews, m.fct_orders)


def delivery_time_model(spark: SparkSession, location: str) -> DataFrame:
    """Predicted days to deliver for held-out orders from facts known at purchase."""
    m = Models(spark, location)
    distances = geo.order_distance(m.stg_orders, m.stg_customers, m.stg_order_items, m.stg_sellers,
                                   geo.zip_centroids(m.stg_geolocation))
    feats = learning.delivery_features(m.fct_orders, m.stg_order_items, m.stg_products, distances)
    return learning.delivery_time_model(feats)


def customer_segments_kmeans(spark: SparkSession, location: str) -> DataFrame:
    """Five customer segments at a fixed point of Lloyd's algorithm."""
    m = Models(spark, location)
    return learning.customer_segments_kmeans(learning.segment_features(m.dim_customers, latest_order_time(m)))


def repeat_purchase_propensity(spark: SparkSession, location: str) -> DataFrame:
    """Probability of a second order within 180 days of the first."""
    m = Models(spark, location)
    feats = learning.repeat_purchase_features(m.int_orders_enriched, m.dim_customers, m.fct_orders,
                                              m.stg_order_reviews, latest_order_time(m))
    return learning.repeat_purchase_propensity(feats)


def category_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Weekly units per English category forecast eight weeks ahead."""
    m = Models(spark, location)
    weekly = learning.weekly_category_units(m.stg_order_items, m.stg_orders, m.dim_products)
    return learning.category_demand_forecast(weekly, learning.last_full_week(m.stg_orders))


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Ten products for each person that they have not bought yet."""
    m = Models(spark, location)
    return recommend.product_recommendations(recommend.purchases(m.stg_order_items, m.stg_orders, m.stg_customers), m.stg_customers)


# --- further analyses ----------------------------------------------------------------------

def item_payment_allocation(spark: SparkSession, location: str) -> DataFrame:
    """What was paid for each order, split over its items to the cent."""
    m = Models(spark, location)
    return allocation.item_payment_allocation(m.stg_order_items, m.stg_order_payments)


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Delivered sales by month, buyer state, seller state and category, with every subtotal."""
    m = Models(spark, location)
    return catalog.sales_cube(m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_sellers, m.dim_products)


def seller_delivery_distance_bands(spark: SparkSession, location: str) -> DataFrame:
    """Delivered order-seller pairs per distance band, with mean days and late share."""
    m = Models(spark, location)
    distances = geo.order_distance(m.stg_orders, m.stg_customers, m.stg_order_items, m.stg_sellers,
                                   geo.zip_centroids(m.stg_geolocation))
    return geo.seller_delivery_distance_bands(distances, m.fct_orders)


def review_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Reviews opened, answered and still unanswered per score and day."""
    return analyses.review_backlog_daily(Models(spark, location).stg_order_reviews)


def customer_state_migration(spark: SparkSession, location: str) -> DataFrame:
    """People with addresses in more than one state, to judge how stable the one-address dimension is."""
    m = Models(spark, location)
    return customers.customer_state_migration(m.stg_customers, m.stg_orders, m.dim_customers)


def revenue_definitions_report(spark: SparkSession, location: str) -> DataFrame:
    """Why the marts' revenue totals differ: each definition per order status."""
    m = Models(spark, location)
    return analyses.revenue_definitions_report(m.stg_orders, m.stg_order_items, m.stg_products, m.stg_sellers,
                                               m.int_orders_enriched)


def dashboard_monthly_kpis(spark: SparkSession, location: str, stored: str) -> DataFrame:
    """Orders, revenue, new customers, late deliveries and reviews per month, from stored marts alone."""
    m = Models(spark, location, stored=stored)
    return analyses.monthly_kpis(m.fct_orders, m.fct_reviews, m.dim_customers)
