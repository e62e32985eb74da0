"""Incremental maintenance of the two fact marts from numbered batches.

* Order facts are merged by order_id through
  :class:`~marketlens.streaming.facts_store.OrderFactsStore`: new orders are
  inserted, orders touched by a batch are replaced by their recomputed row,
  and a batch applied twice changes nothing.
* Review facts are append-only: each batch's review rows, enriched from the
  stored order facts exactly as in the full build, are written under their
  batch number and committed once, so a batch delivered again is not
  appended twice.

Batches already committed are skipped, so a restarted run resumes at the
first batch not yet applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.marks import marked_rows
from marketlens.operators import marts, staging
from marketlens.plans.storage import GrowingTable
from marketlens.streaming.facts_store import OrderFactsStore

FCT_REVIEWS_COLUMNS = (
    "review_id", "order_id", "customer_unique_id", "customer_city", "customer_state", "total_payment_value",
    "days_to_deliver", "days_early_or_late", "review_score", "comment_title", "comment_message",
    "review_created_at", "review_answered_at",
)


def merge_order_batches(spark: SparkSession, store_root: str,
                        batches: Iterable[tuple[int, Mapping[str, DataFrame]]]) -> DataFrame:
    """Apply numbered batches of raw order rows in order; returns the stored fact table."""
    store = OrderFactsStore(spark, store_root)
    for batch_id, batch in batches:
        store.apply_batch(batch, batch_id)
    return store.facts()


class ReviewFactsAppender:
    """Stored ``fct_reviews`` grown by appending enriched review batches, once per batch number."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = GrowingTable(spark, root)

    def append(self, batch_id: int, raw_reviews: DataFrame, orders_fact: DataFrame) -> bool:
        """Enrich one batch of raw review rows and store it; False if its number was stored before."""
        reviewed = marked_rows(orders_fact, {"order_id": raw_reviews.select("order_id")})
        return self.table.append(str(batch_id), marts.fct_reviews(staging.stg_order_reviews(raw_reviews), reviewed))

    def reviews(self) -> DataFrame:
        """The stored review facts, with fct_reviews' columns."""
        return self.table.read(FCT_REVIEWS_COLUMNS)
