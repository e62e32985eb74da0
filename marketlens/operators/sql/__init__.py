"""Reference SQL, one file per model or report, in the DuckDB dialect.

Each file is the plain-SQL statement of what the same-named Spark function
computes, reading the raw tables and other models by name.  The test suite
runs them in DuckDB over the same Parquet tables and compares results with the
Spark output; nothing in the library executes them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Models and reports each file reads, besides the raw tables.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "payment_type_mix": ("stg_order_payments",),
    "order_status_funnel": ("stg_orders",),
    "weekday_hour_orders": ("stg_orders",),
    "review_response_times": ("stg_order_reviews",),
    "review_comment_coverage": ("stg_order_reviews",),
    "seller_shipping_compliance": ("stg_order_items", "stg_orders"),
    "check_unique": ("stg_order_reviews",),
    "check_not_null": ("stg_products",),
    "check_accepted_values": ("stg_orders",),
    "zip_centroids": ("stg_geolocation",),
    "order_distance": ("stg_order_items", "stg_orders", "stg_customers", "stg_sellers", "zip_centroids"),
    "review_scores_by_day": ("stg_order_reviews",),
    "review_backlog_daily": ("stg_order_reviews",),
    "hourly_orders": ("stg_orders",),
    "late_deliveries": ("stg_orders",),
}


@cache
def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name``: its dependencies as CTEs, then its body."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDS_ON.get(n, ()):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} as (\n{_body(n)}\n)" for n in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    head = "with " + ",\n".join(ctes)
    if body.lstrip().lower().startswith("with"):
        # The body's own CTEs continue the list, so its ORDER BY stays outermost.
        return head + ",\n" + body.lstrip()[4:].lstrip()
    return head + "\n" + body
