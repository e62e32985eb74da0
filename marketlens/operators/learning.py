"""Learned models over the marts, trained and scored with Spark ML.

Feature preparation is DataFrame code; fitting and scoring run in Spark ML's
distributed estimators, so no training set is ever gathered on one machine.
Held-out rows are chosen by a rule on the order ID (last hex digit ``0`` or
``1``), which is stable across runs and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_DAY, elapsed_days, elapsed_micros
from marketlens.functions.time import wall_clock
from marketlens.session import checkpoint_root, materialize

SEED = 20180907


def is_held_out(order_id: Column) -> Column:
    """Rows kept out of training: order IDs ending in '0' or '1'."""
    return F.substring(order_id, -1, 1).isin("0", "1")


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _known(c: Column) -> Column:
    return F.when(c.isNull(), 0.0).otherwise(1.0)


# --- low review scores -----------------------------------------------------------------------

def review_features(reviews_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Order and delivery facts of each review row (the score itself is never a feature)."""
    orders = orders_fact.select(
        "order_id", "order_status", "total_items", "total_freight_value", "total_payment_installments",
        "estimated_delivery_at", "ordered_at",
    )
    r = reviews_fact.join(orders, "order_id", "left")
    late = F.col("days_early_or_late") < 0
    return r.select(
        "review_id", "order_id",
        (F.col("review_score") <= 2).alias("low"),
        _num(F.col("days_to_deliver")).alias("f_days"),
        _known(F.col("days_to_deliver")).alias("f_delivered"),
        _num(F.col("days_early_or_late")).alias("f_margin"),
        F.when(late, 1.0).otherwise(0.0).alias("f_late"),
        F.when(late, -_num(F.col("days_early_or_late"))).otherwise(0.0).alias("f_days_late"),
        F.log1p(_num(F.col("total_payment_value"))).alias("f_value"),
        _num(F.col("total_items")).alias("f_items"),
        F.log1p(_num(F.col("total_freight_value"))).alias("f_freight"),
        _num(F.col("total_payment_installments")).alias("f_payments"),
        F.when(F.col("order_status") == "delivered", 1.0).otherwise(0.0).alias("f_status_delivered"),
        F.when(F.col("order_status") == "canceled", 1.0).otherwise(0.0).alias("f_status_canceled"),
        _num(elapsed_days(F.col("ordered_at"), F.col("estimated_delivery_at"))).alias("f_promised_days"),
    )


def review_low_score_model(reviews_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Probability that a held-out review is low (score 1 or 2), from a logistic regression."""
    feats = review_features(reviews_fact, orders_fact)
    cols = [c for c in feats.columns if c.startswith("f_")]
    data = feats.withColumn("label", F.col("low").cast("double"))
    train = data.where(~is_held_out(F.col("order_id")) & F.col("low").isNotNull())
    test = data.where(is_held_out(F.col("order_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.0, standardization=True),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("review_id", "order_id", "low",
                         vector_to_array("probability")[1].alias("p_low"))


# --- delivery time ---------------------------------------------------------------------------

def delivery_features(orders_fact: DataFrame, items: DataFrame, products: DataFrame, distances: DataFrame) -> DataFrame:
    """Facts known at purchase for each order that reached its customer."""
    per_order_items = items.join(products.select("product_id", "weight_g", "length_cm", "height_cm", "width_cm"),
                                 "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("weight_g").cast("double")).alias("_weight"),
        F.sum((F.col("length_cm") * F.col("height_cm") * F.col("width_cm")).cast("double")).alias("_volume"),
        F.count_distinct("seller_id").alias("_sellers"),
    )
    per_order_distance = distances.groupBy("order_id").agg(
        F.avg("distance_km").alias("_distance"), F.max("distance_km").alias("_max_distance"),
        F.min("seller_state").alias("seller_state"),
    )
    reached = orders_fact.where(F.col("days_to_deliver").isNotNull())
    x = reached.join(per_order_items, "order_id", "left").join(per_order_distance, "order_id", "left")
    return x.select(
        "order_id", "days_to_deliver",
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
        F.coalesce(F.col("seller_state"), F.lit("unknown")).alias("seller_state"),
        _num(elapsed_days(F.col("ordered_at"), F.col("estimated_delivery_at"))).alias("f_promised_days"),
        _num(F.col("_distance")).alias("f_distance"),
        _known(F.col("_distance")).alias("f_distance_known"),
        _num(F.col("_max_distance")).alias("f_max_distance"),
        _num(F.col("total_items")).alias("f_items"),
        F.log1p(_num(F.col("total_items_price"))).alias("f_price"),
        F.log1p(_num(F.col("total_freight_value"))).alias("f_freight"),
        F.log1p(_num(F.col("_weight"))).alias("f_weight"),
        F.log1p(_num(F.col("_volume"))).alias("f_volume"),
        _num(F.col("_sellers")).alias("f_sellers"),
        F.month(F.col("ordered_at")).cast("double").alias("f_month"),
        F.dayofweek(F.col("ordered_at")).cast("double").alias("f_weekday"),
        (F.year(F.col("ordered_at")) * 12 + F.month(F.col("ordered_at"))).cast("double").alias("f_period"),
    )


def delivery_time_model(features: DataFrame) -> DataFrame:
    """Gradient-boosted trees predicting days to deliver; returns held-out predictions."""
    features = materialize(features, "delivery-features")  # fitting and scoring read them several times
    num_cols = [c for c in features.columns if c.startswith("f_")]
    train = features.where(~is_held_out(F.col("order_id")))
    test = features.where(is_held_out(F.col("order_id")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["_cs", "_ss"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cs", "_ss"], outputCols=["_cs_v", "_ss_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=num_cols + ["_cs_v", "_ss_v"], outputCol="features"),
        GBTRegressor(labelCol="days_to_deliver", maxIter=40, maxDepth=4, stepSize=0.15, seed=SEED,
                     lossType="absolute", subsamplingRate=0.8),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("order_id", "days_to_deliver", F.col("prediction").alias("predicted_days"))


# --- customer segments -----------------------------------------------------------------------

LEAST_GAIN = 1e-10  # in squared distance

def segment_features(customers_dim: DataFrame, as_of) -> DataFrame:
    """x1 = ln(1 + orders), x2 = ln(1 + lifetime value), x3 = recency in years."""
    recency = elapsed_micros(F.col("last_order_at"), wall_clock(as_of)) / F.lit(float(MICROS_PER_DAY))
    return customers_dim.select(
        "customer_unique_id",
        F.log1p(F.col("total_orders").cast("double")).alias("x1"),
        F.log1p(F.col("lifetime_value").cast("double")).alias("x2"),
        (recency / F.lit(365.0)).alias("x3"),
    )


def _squared_distance(centre: tuple[float, float, float]) -> Column:
    """Squared Euclidean distance over the features that a person has."""
    return sum((F.coalesce((F.col(x) - F.lit(c)) ** 2, F.lit(0.0)) for x, c in zip(("x1", "x2", "x3"), centre)), F.lit(0.0))


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), ties to the lower index."""
    dist = [_squared_distance(c) for c in centres]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best.cast("int")


def customer_segments_kmeans(features: DataFrame, k: int = 5) -> DataFrame:
    """Five segments at a fixed point of Lloyd's algorithm.

    Spark ML's k-means (k-means|| seeding) gives the starting centres; exact
    Lloyd rounds then run until no person changes segment, so every person
    ends in the segment whose centre (the mean of its members) is nearest.
    A person without a purchase time is placed by the other features.  A move
    that brings nobody nearer by ``LEAST_GAIN`` ends the rounds; each that does lowers
    the sum of distances, so they do end.  Each round is one aggregate of k rows; the centres are k numbers per
    feature, so they travel to the tasks as literals.
    """
    checkpoint_root(features.sparkSession)
    pts = materialize(features, "segment-features")
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(pts.dropna(subset=["x1", "x2", "x3"]))
    start = KMeans(k=k, seed=SEED, maxIter=50, tol=0.0).fit(vec)
    centres = [tuple(float(v) for v in c) for c in start.clusterCenters()]
    assigned = materialize(pts.withColumn("segment", _nearest(centres)), "segments")
    while True:
        means = assigned.groupBy("segment").agg(F.avg("x1"), F.avg("x2"), F.avg("x3"), F.count(F.lit(1))).collect()
        by_seg = {r[0]: tuple(old if new is None else new for new, old in zip(r[1:4], centres[r[0]])) for r in means}
        if len(by_seg) < len(centres):
            # An emptied segment restarts at the point farthest from its own centre.
            far = assigned.withColumn("_d", _distance_to_own(centres)).orderBy(F.desc("_d")).limit(1).collect()[0]
            for i in range(len(centres)):
                if i not in by_seg:
                    by_seg[i] = tuple(old if new is None else new for new, old in zip((far["x1"], far["x2"], far["x3"]), centres[i]))
                    break
        centres = [by_seg.get(i, centres[i]) for i in range(len(centres))]
        moved = assigned.withColumn("_next", _nearest(centres))
        gain = _distance_to_own(centres) - F.least(*map(_squared_distance, centres))
        changed = moved.where(gain > LEAST_GAIN).limit(1).count()
        if changed == 0 and len(means) == len(centres):
            break
        assigned = materialize(moved.select("customer_unique_id", "x1", "x2", "x3", F.col("_next").alias("segment")),
                               "segments")
    return assigned.select("customer_unique_id", "x1", "x2", "x3", "segment")


def _distance_to_own(centres) -> Column:
    expr = F.lit(0.0)
    for i, c in enumerate(centres):
        expr = F.when(F.col("segment") == i, _squared_distance(c)).otherwise(expr)
    return expr


# --- repeat purchase -------------------------------------------------------------------------

REPEAT_WINDOW_DAYS = 180


def repeat_purchase_features(enriched: DataFrame, customers_dim: DataFrame, orders_fact: DataFrame,
                             reviews: DataFrame, as_of) -> DataFrame:
    """First-order facts and the repeat label of every person old enough to be judged."""
    window_us = REPEAT_WINDOW_DAYS * MICROS_PER_DAY
    cutoff = wall_clock(as_of) - F.expr(f"INTERVAL {REPEAT_WINDOW_DAYS} DAYS")
    people = customers_dim.where(F.col("first_order_at") <= cutoff).select(
        "customer_unique_id", "first_order_at", "customer_state")
    orders = enriched.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "order_id", "ordered_at")
    # The first order: smallest (time, order_id), found with a partial aggregate per person.
    first = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("ordered_at", "order_id")).alias("_first")).select(
        "customer_unique_id", F.col("_first.order_id").alias("first_order_id"))
    # A day's first and last order tell whether any lies in the window, so a very frequent person has few rows to join.
    daily = orders.groupBy("customer_unique_id", F.to_date("ordered_at").alias("_day")).agg(
        F.min("ordered_at").alias("_from"), F.max("ordered_at").alias("_to"))
    within = lambda at: elapsed_micros(F.col("first_order_at"), F.col(at)).between(1, window_us)
    repeats = daily.join(people.select("customer_unique_id", "first_order_at"), "customer_unique_id").groupBy(
        "customer_unique_id").agg(F.count_if(within("_from") | within("_to")).alias("_repeats"))
    review_of = reviews.groupBy("order_id").agg(F.avg("review_score").alias("_score"), F.count(F.lit(1)).alias("_reviews"))
    facts = orders_fact.select("order_id", "order_status", "total_items", "total_items_price", "total_freight_value",
                               "total_payment_value", "total_payment_installments", "days_to_deliver",
                               "days_early_or_late")
    x = (people.join(first, "customer_unique_id", "left").join(repeats, "customer_unique_id", "left")
         .join(facts, F.col("first_order_id") == facts["order_id"], "left")
         .join(review_of, "order_id", "left"))
    return x.select(
        "customer_unique_id",
        (F.coalesce(F.col("_repeats"), F.lit(0)) > 0).alias("repeat"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
        F.log1p(_num(F.col("total_payment_value"))).alias("f_value"),
        _num(F.col("total_items")).alias("f_items"),
        F.log1p(_num(F.col("total_freight_value"))).alias("f_freight"),
        _num(F.col("total_payment_installments")).alias("f_payments"),
        _num(F.col("days_to_deliver")).alias("f_days"),
        _known(F.col("days_to_deliver")).alias("f_delivered"),
        _num(F.col("days_early_or_late")).alias("f_margin"),
        _num(F.col("_score")).alias("f_score"),
        _known(F.col("_score")).alias("f_reviewed"),
        F.when(F.col("order_status") == "delivered", 1.0).otherwise(0.0).alias("f_status_delivered"),
        F.month(F.col("first_order_at")).cast("double").alias("f_month"),
    )


def repeat_purchase_propensity(features: DataFrame) -> DataFrame:
    """Logistic regression of the repeat label; every row is scored.

    Without regularisation and with an intercept, the fitted probabilities
    average to the observed repeat share.
    """
    num_cols = [c for c in features.columns if c.startswith("f_")]
    # Fitting and scoring read the features several times.
    data = materialize(features.withColumn("label", F.col("repeat").cast("double")), "repeat-features")
    model = Pipeline(stages=[
        StringIndexer(inputCol="customer_state", outputCol="_cs", handleInvalid="keep"),
        OneHotEncoder(inputCol="_cs", outputCol="_cs_v", handleInvalid="keep"),
        VectorAssembler(inputCols=num_cols + ["_cs_v"], outputCol="features"),
        LogisticRegression(maxIter=200, regParam=0.0, tol=1e-10),
    ]).fit(data)
    return model.transform(data).select("customer_unique_id", "repeat",
                                        vector_to_array("probability")[1].alias("p_repeat"))


# --- category demand -------------------------------------------------------------------------

FIT_WEEKS = 26
HORIZON_WEEKS = 8


def weekly_category_units(items: DataFrame, orders: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Units sold per English category and purchase week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("ordered_at")).cast("date")
    return (
        items.where(F.col("order_item_id").isNotNull())
        .join(orders.where(F.col("ordered_at").isNotNull()).select("order_id", week.alias("week_start")), "order_id")
        .join(products_dim.select("product_id", "category_name_english"), "product_id")
        .groupBy("category_name_english", "week_start")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def category_demand_forecast(weekly: DataFrame, last_full_week, fit_weeks: int = FIT_WEEKS,
                             horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Linear-trend forecast of weekly units per category for the ``horizon`` weeks after ``last_full_week``.

    Each category's least-squares line is fitted to its last ``fit_weeks``
    weeks up to ``last_full_week`` (weeks without sales count as 0).  The sums
    the fit needs are partial aggregates; the sums over the week index follow
    from the window length, so no calendar grid is materialised.
    """
    end = F.lit(last_full_week).cast("date")
    t = (F.datediff(F.col("week_start"), end) / F.lit(7)).cast("double")  # 0 for the last week, negative before
    lo = -(fit_weeks - 1)
    # Categories that sold nothing lately stay, with a forecast of 0.
    units = F.when((t >= F.lit(float(lo))) & (t <= F.lit(0.0)), F.col("units")).otherwise(F.lit(0))
    fit = weekly.groupBy("category_name_english").agg(F.sum(units).cast("double").alias("sy"), F.sum(t * units).alias("sty"))
    n = float(fit_weeks)
    st = sum(range(lo, 1)) * 1.0
    stt = sum(x * x for x in range(lo, 1)) * 1.0
    denom = n * stt - st * st
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    ahead = fit.select("category_name_english", intercept.alias("_a"), slope.alias("_b"),
                       (F.col("sy") / F.lit(n)).alias("recent_mean_units"),
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    return ahead.select(
        "category_name_english",
        F.date_add(end, F.col("weeks_ahead") * 7).alias("week_start"),
        "weeks_ahead",
        F.greatest(F.lit(0.0), F.col("_a") + F.col("_b") * F.col("weeks_ahead").cast("double")).alias("forecast_units"),
        "recent_mean_units",
    )


def last_full_week(orders: DataFrame):
    """Monday of the last week before the week of the latest purchase (which may be partial)."""
    latest = orders.agg(F.max("ordered_at")).first()[0]
    if latest is None:
        return None
    monday = (latest - dt.timedelta(days=latest.weekday())).date()
    return monday - dt.timedelta(days=7)

