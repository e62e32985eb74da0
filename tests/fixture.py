"""A small hand-worked marketplace, built as raw all-text tables.

The rows are made up for the tests; the expected results in the tests were
worked out by hand from the model definitions.  Dates are in 2018.
"""

from __future__ import annotations

from marketlens.sources.schemas import RAW_COLUMNS


def _ts(s):
    if s is None:
        return None
    return f"2018-{s}" if len(s) > 5 else f"2018-{s} 00:00:00"


ORDERS = [
    # order, customer, status, purchased, to carrier, to customer, estimated
    ("o1", "c1", "delivered", "01-01", "01-02 12:00:00", "01-05 12:00:00", "01-10"),
    ("o2", "c2", "delivered", "02-01 06:00:00", "02-01 03:00:00", "02-11 12:00:00", "02-10"),
    ("o3", "c3", "shipped", "02-03", "02-04", None, "02-20"),
    ("o4", "c4", "canceled", "03-01", None, "03-03", "03-03"),
    ("o5", "c5", "delivered", "01-15", "01-16", None, "01-30"),
]
CUSTOMERS = [
    ("c1", "u1", "01001", "alpha", "SP"),
    ("c2", "u1", "20002", "beta", "RJ"),
    ("c3", "u2", "30003", "gamma", "MG"),
    ("c4", "u3", "01004", "alpha", "SP"),
    ("c5", "u3", "01004", "alpha", "SP"),
    ("c6", "u4", "40006", "delta", "BA"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2018-01-03 00:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "2018-01-03 00:00:00", "10.00", "1.00"),
    ("o1", "3", "p2", "s2", "2018-01-03 00:00:00", "30.00", "3.00"),
    ("o2", "1", "p1", "s1", "2018-02-02 00:00:00", "16.00", "2.00"),
    ("o3", "1", "p2", "s3", "2018-02-05 00:00:00", "40.00", "4.00"),
    ("o5", "1", "p3", "s2", "2018-01-17 00:00:00", "5.00", "0.50"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "6", "50.00"),
    ("o1", "2", "voucher", "1", "5.00"),
    ("o2", "1", "credit_card", "10", "18.00"),
    ("o3", "1", "boleto", "1", "44.00"),
    ("o4", "1", "credit_card", "2", "20.00"),
]
REVIEWS = [
    ("r1", "o1", "5", None, 'line one\nwith a comma, and a "quote"', "2018-01-06 00:00:00", "2018-01-07 10:00:00"),
    ("r1", "o2", "5", "ok", "ends in a backslash \\", "2018-02-12 00:00:00", "2018-02-12 06:00:00"),
    ("r2", "o2", "1", None, "", "2018-02-12 00:00:00", None),
    ("r3", "o3", "3", None, None, "2018-02-21 00:00:00", "2018-02-21 12:00:00"),
]
PRODUCTS = [
    ("p1", "cat_a", "10", "100", "1", "500", "10", "10", "10"),
    ("p2", "cat_b", "12", "120", "2", "0", "20", "5", "5"),
    ("p3", None, None, None, None, "250", "1", "1", "1"),
    ("p4", "cat_a", "9", "90", "3", "100", "5", "5", "5"),
]
TRANSLATIONS = [("cat_a", "cat_a_en")]
SELLERS = [("s1", "01001", "alpha", "SP"), ("s2", "20002", "beta", "RJ"), ("s3", "30003", "gamma", "MG")]
GEOLOCATION = [("01001", "-23.5", "-46.625", "alpha", "SP"), ("01001", "-23.75", "-46.5", "alpha", "SP")]


def raw_rows() -> dict[str, list[tuple]]:
    # Approval is recorded at purchase time.
    orders = [(o, c, s, _ts(p), _ts(p), _ts(tc), _ts(tu), _ts(e)) for o, c, s, p, tc, tu, e in ORDERS]
    return {
        "market_orders": orders,
        "customers": list(CUSTOMERS),
        "order_items": list(ITEMS),
        "order_payments": list(PAYMENTS),
        "order_reviews": list(REVIEWS),
        "products": list(PRODUCTS),
        "sellers": list(SELLERS),
        "geolocation": list(GEOLOCATION),
        "product_category_name_translation": list(TRANSLATIONS),
    }


def raw_frames(spark, rows: dict[str, list[tuple]] | None = None) -> dict:
    rows = rows or raw_rows()
    return {
        t: spark.createDataFrame(r, ", ".join(f"{c} string" for c in RAW_COLUMNS[t]))
        for t, r in rows.items()
    }


def write_location(spark, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    """Store the raw tables as Parquet under ``folder`` (one ``<table>.parquet`` each)."""
    for t, df in raw_frames(spark, rows).items():
        df.write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder
