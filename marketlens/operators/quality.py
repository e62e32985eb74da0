"""Data-quality assertions: unique, not null and accepted values.

An assertion passes when it finds nothing.  The single-check functions return
the offending values or rows as a DataFrame (nothing is collected to the
driver).  :func:`evaluate_rules` turns a list of declared assertions into one
report, computing all NULL and accepted-value checks of a model in a single
aggregate pass and each uniqueness check as one grouped count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL (an empty or blank text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each non-NULL value outside ``values`` (compared exactly), with its row count."""
    values = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str  # "unique", "not_null" or "accepted_values"
    values: tuple = ()


# Accepted review scores and order statuses, as declared by the project.
REVIEW_SCORES = (1, 2, 3, 4, 5)
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")


def _rules(model: str, unique=(), not_null=(), accepted=()) -> list[Rule]:
    out = [Rule(model, c, "unique") for c in unique]
    out += [Rule(model, c, "not_null") for c in not_null]
    out += [Rule(model, c, "accepted_values", tuple(v)) for c, v in accepted]
    return out


# Every assertion the project declares, per model, in declaration order by layer.
STAGING_RULES = (
    _rules("stg_orders", unique=["order_id"], not_null=["order_id", "customer_id", "order_status"])
    + _rules("stg_customers", unique=["customer_id"], not_null=["customer_id", "customer_unique_id"])
    + _rules("stg_order_items", not_null=["order_id", "product_id", "seller_id"])
    + _rules("stg_products", unique=["product_id"], not_null=["product_id"])
    + _rules("stg_product_category_translations", unique=["category_name"],
             not_null=["category_name", "category_name_english"])
    + _rules("stg_sellers", unique=["seller_id"], not_null=["seller_id"])
    + _rules("stg_order_payments", not_null=["order_id", "payment_value"])
    + _rules("stg_order_reviews", not_null=["review_id", "order_id", "review_score"],
             accepted=[("review_score", REVIEW_SCORES)])
    + _rules("stg_geolocation", not_null=["zip_code", "latitude", "longitude"])
)
INTERMEDIATE_RULES = (
    _rules("int_orders_enriched", unique=["order_id"],
           not_null=["order_id", "customer_unique_id", "total_payment_value", "total_items"])
    + _rules("int_customer_lifetime", unique=["customer_unique_id"],
             not_null=["customer_unique_id", "lifetime_value", "total_orders"])
    + _rules("int_delivery_performance", unique=["order_id"],
             not_null=["order_id", "days_to_deliver", "days_early_or_late"])
)
MART_RULES = (
    _rules("fct_orders", unique=["order_id"],
           not_null=["order_id", "customer_unique_id", "order_status", "total_payment_value"],
           accepted=[("order_status", ORDER_STATUSES)])
    + _rules("dim_customers", unique=["customer_unique_id"],
             not_null=["customer_unique_id", "customer_city", "lifetime_value"])
    + _rules("dim_sellers", unique=["seller_id"], not_null=["seller_id", "total_revenue"])
    + _rules("dim_products", unique=["product_id"],
             not_null=["product_id", "category_name_english", "total_revenue"])
    + _rules("fct_reviews", not_null=["review_id", "order_id", "review_score", "customer_unique_id"],
             accepted=[("review_score", REVIEW_SCORES)])
)
ALL_RULES = STAGING_RULES + INTERMEDIATE_RULES + MART_RULES


def rules_for(models: Iterable[str] | None = None, layer: str | None = None) -> list[Rule]:
    """The declared rules of some models or of one layer (``stg``, ``int`` or marts)."""
    rules = list(ALL_RULES)
    if layer == "staging":
        rules = list(STAGING_RULES)
    elif layer == "intermediate":
        rules = list(INTERMEDIATE_RULES)
    elif layer == "marts":
        rules = list(MART_RULES)
    if models is not None:
        wanted = set(models)
        rules = [r for r in rules if r.model in wanted]
    return rules


REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


def _model_pass(df: DataFrame, model: str, rules: list[Rule]) -> list[DataFrame]:
    """Single-row failure counts for one model: one aggregate for NULL and accepted-value
    rules, one grouped count per uniqueness rule."""
    parts: list[DataFrame] = []
    cheap = [r for r in rules if r.check in ("not_null", "accepted_values")]
    if cheap:
        aggs = []
        for i, r in enumerate(cheap):
            c = F.col(r.column)
            if r.check == "not_null":
                aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_f{i}"))
            else:
                outside = F.when(c.isNotNull() & ~c.isin(list(r.values)), c)
                aggs.append(F.count_distinct(outside).alias(f"_f{i}"))
        counted = df.agg(*aggs)
        stack = ", ".join(
            f"'{r.column}', '{r.check}', _f{i}" for i, r in enumerate(cheap)
        )
        parts.append(counted.selectExpr(
            f"'{model}' as model", f"stack({len(cheap)}, {stack}) as (column_name, check_name, failures)"
        ))
    for r in rules:
        if r.check == "unique":
            failures = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(
                F.lit(model).alias("model"), F.lit(r.column).alias("column_name"),
                F.lit("unique").alias("check_name"), "failures",
            ))
    return parts


def evaluate_rules(models: Mapping[str, DataFrame] | Callable[[str], DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """One report row per rule: model, column_name, check_name, failures, passed.

    ``models`` maps a model name to its DataFrame (or is a function doing so).
    Failures count rows for not_null, and distinct offending values for unique
    and accepted_values.
    """
    get = models if callable(models) else models.__getitem__
    rules = list(rules)
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    parts: list[DataFrame] = []
    for model, model_rules in by_model.items():
        parts.extend(_model_pass(get(model), model, model_rules))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "model", "column_name", "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
