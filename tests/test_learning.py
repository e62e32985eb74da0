"""Learned models reach their stated quality on held-out or fitted rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import jobs


def auc(labels, scores) -> float:
    y = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    pos, neg = y.sum(), (~y).sum()
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_low_score_model(spark, sf001):
    out = jobs.review_low_score_model(spark, sf001).toPandas()
    assert out.order_id.str[-1].isin(["0", "1"]).all()
    assert ((out.p_low >= 0) & (out.p_low <= 1)).all()
    assert auc(out.low, out.p_low) >= 0.60
    assert abs(out.p_low.mean() - out.low.mean()) <= 0.03


def test_delivery_time_model_beats_the_mean(spark, sf001):
    out = jobs.delivery_time_model(spark, sf001).toPandas()
    facts = jobs.fct_orders(spark, sf001).where(F.col("days_to_deliver").isNotNull()).toPandas()
    train = facts[~facts.order_id.str[-1].isin(["0", "1"])]
    assert set(out.order_id) == set(facts.order_id) - set(train.order_id)
    baseline = np.abs(out.days_to_deliver - train.days_to_deliver.mean()).mean()
    assert np.abs(out.days_to_deliver - out.predicted_days).mean() <= 0.95 * baseline


def test_segments_are_a_fixed_point(spark, sf001):
    out = jobs.customer_segments_kmeans(spark, sf001).toPandas()
    x = out[["x1", "x2", "x3"]].to_numpy()
    seg = out.segment.to_numpy()
    assert set(seg) == {0, 1, 2, 3, 4}
    centres = np.array([x[seg == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), seg]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()


def test_repeat_propensity_is_calibrated(spark, sf001):
    out = jobs.repeat_purchase_propensity(spark, sf001).toPandas()
    assert out.customer_unique_id.is_unique
    assert abs(out.p_repeat.mean() - out.repeat.mean()) <= 0.01
    assert auc(out.repeat, out.p_repeat) >= 0.5


def test_demand_forecast_shape(spark, sf001):
    out = jobs.category_demand_forecast(spark, sf001).toPandas()
    assert (out.forecast_units >= 0).all()
    per_cat = out.groupby("category_name_english").weeks_ahead.apply(sorted)
    assert all(list(v) == list(range(1, 9)) for v in per_cat)
