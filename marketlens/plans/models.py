"""The model graph: raw sources -> staging -> intermediate -> marts.

:class:`Models` builds each model lazily from one raw location, once per
instance, so a job that needs several models composes them into a single
logical plan and Catalyst prunes whatever the job does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import intermediate, marts, staging
from marketlens.plans.storage import read_latest
from marketlens.sources.tables import RawTables

STAGING_NAMES = tuple(staging.STAGING_MODELS)
INTERMEDIATE_NAMES = ("int_orders_enriched", "int_customer_lifetime", "int_delivery_performance")
MART_NAMES = ("fct_orders", "fct_reviews", "dim_customers", "dim_sellers", "dim_products")


class Models:
    """Every model of the project, built on demand from the raw tables at ``location``.

    ``raw`` may be given instead of a location, e.g. a mapping of raw table
    name to DataFrame for tests or for batches that did not come from storage.
    ``stored_fct_orders`` lets ``fct_reviews`` read an already stored order fact
    table instead of recomputing it.  ``stored`` names the folder that an earlier
    build stored its marts in: all five are then read from there, as they are.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, raw=None, stored_fct_orders: DataFrame | None = None,
                 stored: str | None = None):
        if raw is None and location is None:
            raise ValueError("give a raw location or raw tables")
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, location)
        self._stored_fct_orders = stored_fct_orders
        if stored is not None:
            for name in MART_NAMES:
                self.use(name, read_latest(spark, f"{stored.rstrip('/')}/marts/{name}"))

    def model(self, name: str) -> DataFrame:
        """Any model by its name, e.g. ``models.model("stg_orders")``."""
        if name not in STAGING_NAMES + INTERMEDIATE_NAMES + MART_NAMES:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> "Models":
        """Replace one model by an already materialized version (e.g. a stored or checkpointed table)."""
        self.model(name)  # validates the name
        self.__dict__[name] = df
        return self

    def _stage(self, name: str) -> DataFrame:
        source, fn = staging.STAGING_MODELS[name]
        return fn(self.raw[source])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._stage("stg_orders")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._stage("stg_customers")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._stage("stg_order_items")

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return self._stage("stg_order_payments")

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return self._stage("stg_order_reviews")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._stage("stg_products")

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return self._stage("stg_sellers")

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return self._stage("stg_geolocation")

    @cached_property
    def stg_product_category_translations(self) -> DataFrame:
        return self._stage("stg_product_category_translations")

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return intermediate.int_orders_enriched(
            self.stg_orders, self.stg_customers, self.stg_order_items, self.stg_order_payments
        )

    @cached_property
    def int_customer_lifetime(self) -> DataFrame:
        return intermediate.int_customer_lifetime(self.int_orders_enriched)

    @cached_property
    def int_delivery_performance(self) -> DataFrame:
        return intermediate.int_delivery_performance(self.int_orders_enriched)

    @cached_property
    def fct_orders(self) -> DataFrame:
        if self._stored_fct_orders is not None:
            return self._stored_fct_orders
        return marts.fct_orders(self.int_orders_enriched)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return marts.fct_reviews(self.stg_order_reviews, self.fct_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.int_customer_lifetime)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers, self.stg_order_items, self.stg_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_product_category_translations, self.stg_order_items)
