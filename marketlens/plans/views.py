"""The staging and intermediate models as views in the catalog.

A view is stored SQL over the folders of the raw tables.  Whoever reads it, in
whatever session, gets the model over the files that are there at that moment;
nothing has to be published again when data arrives, and no rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from marketlens.operators.intermediate import ENRICHED_COLUMNS
from marketlens.operators.staging import STAGING_MODELS, staged_columns
from marketlens.sources.tables import source_path

# Totals of one order: name -> aggregate over the staged rows, and the zero for an order without any.
ITEM_TOTALS = {
    "total_items": ("count(order_item_id)", "0L"),
    "total_items_price": ("sum(price)", "CAST(0 AS DECIMAL(28,2))"),
    "total_freight_value": ("sum(freight_value)", "CAST(0 AS DECIMAL(28,2))"),
}
PAYMENT_TOTALS = {
    "total_payment_value": ("sum(payment_value)", "CAST(0 AS DECIMAL(28,2))"),
    "total_payment_installments": ("count(payment_sequential)", "0L"),
}


def stored_source(location: str) -> Callable[[str], str]:
    """How SQL names a raw table that lies under ``location``."""
    return lambda table: f"parquet.`{source_path(location, table)}`"


def _elapsed(start: str, end: str, seconds: int) -> str:
    """Signed time between two zone-less timestamps, in units of so many seconds: whole microseconds, divided once."""
    micros = f"CAST(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(24,6)) * 1000000 AS BIGINT)"
    return f"{micros} / {seconds * 1_000_000}.0D"


def _totals(model: str, totals: dict[str, tuple[str, str]]) -> str:
    listed = ", ".join(f"{aggregate} AS {name}" for name, (aggregate, _) in totals.items())
    return f"(SELECT order_id, {listed} FROM {model} GROUP BY order_id)"


def view_queries(spark: SparkSession, source: Callable[[str], str], database: str) -> dict[str, str]:
    """SQL of the twelve views, in the order in which they can be created."""
    view = lambda name: f"`{database}`.{name}"
    queries = {}
    for model, (table, _) in STAGING_MODELS.items():
        listed = ", ".join(f"CAST({raw} AS {kind}) AS {name}" for raw, name, kind in staged_columns(spark, model))
        queries[model] = f"SELECT {listed} FROM {source(table)}"

    zeros = {name: zero for totals in (ITEM_TOTALS, PAYMENT_TOTALS) for name, (_, zero) in totals.items()}
    buyer = {"customer_city": "city", "customer_state": "state"}
    column = lambda c: f"coalesce({c}, {zeros[c]}) AS {c}" if c in zeros else f"{buyer[c]} AS {c}" if c in buyer else c
    queries["int_orders_enriched"] = (
        f"SELECT {', '.join(map(column, ENRICHED_COLUMNS))} FROM {view('stg_orders')} "
        f"LEFT JOIN {view('stg_customers')} USING (customer_id) "
        f"LEFT JOIN {_totals(view('stg_order_items'), ITEM_TOTALS)} USING (order_id) "
        f"LEFT JOIN {_totals(view('stg_order_payments'), PAYMENT_TOTALS)} USING (order_id)")
    queries["int_customer_lifetime"] = (
        "SELECT customer_unique_id, count(order_id) AS total_orders, sum(total_payment_value) AS lifetime_value, "
        "try_divide(CAST(CAST(sum(total_payment_value) * 100 AS BIGINT) AS DOUBLE), CAST(count(order_id) * 100 AS DOUBLE)) AS avg_order_value, "
        "min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at, sum(total_items) AS total_items_purchased "
        f"FROM {view('int_orders_enriched')} GROUP BY customer_unique_id")
    durations = {
        "hours_to_carrier": _elapsed("ordered_at", "delivered_to_carrier_at", 3_600),
        "days_to_deliver": _elapsed("ordered_at", "delivered_to_customer_at", 86_400),
        "days_early_or_late": _elapsed("delivered_to_customer_at", "estimated_delivery_at", 86_400),
    }
    kept = [c for c in ENRICHED_COLUMNS[:11] if c not in ("customer_id", "approved_at", "delivered_to_carrier_at")]
    queries["int_delivery_performance"] = (
        f"SELECT {', '.join(kept + [f'{sql} AS {name}' for name, sql in durations.items()])} "
        f"FROM {view('int_orders_enriched')} WHERE delivered_to_customer_at IS NOT NULL")
    return queries


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Put one view into the catalog, in place of an earlier one of that name."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish(spark: SparkSession, source: Callable[[str], str], database: str | None = None) -> dict[str, str]:
    """Publish the twelve models over the raw tables that ``source`` names; returns each view's full name by its model's."""
    database = database or spark.catalog.currentDatabase()
    queries = view_queries(spark, source, database)
    for model, query in queries.items():
        publish_view(spark, f"`{database}`.{model}", query)
    return {model: f"`{database}`.{model}" for model in queries}
