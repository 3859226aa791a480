"""Approximate and learned outputs checked against brute force and held-out baselines."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from parcelstar.plans import jobs, models
from parcelstar.plans.warehouse import warehouse_for
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def test_approx_orders_within_five_percent(spark, mid_dir):
    star = warehouse_for(spark, mid_dir).star
    exact = (star.where(F.col("seller_sk").isNotNull()).groupBy("seller_nk")
             .agg(F.count_distinct("order_nk").alias("exact")))
    got = jobs.approx_orders_by_seller(spark, mid_dir).join(exact, "seller_nk", "full")
    rows = got.collect()
    assert all(r.estimated_orders is not None and r.exact is not None for r in rows)
    assert all(abs(r.estimated_orders - r.exact) <= math.ceil(0.05 * r.exact) for r in rows)


def _position_ok(values: list[int], got: int, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1.0, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_delay_quantiles_are_near_their_rank(spark, mid_dir):
    star = warehouse_for(spark, mid_dir).star
    orders = (star.groupBy("order_nk").agg(F.max("delay_days").alias("d"),
                                           F.max("customer_state").alias("s"))
              .where(F.col("d").isNotNull()))
    exact = {r.s: sorted(r.v) for r in orders.groupBy("s").agg(F.collect_list("d").alias("v")).collect()}
    for r in jobs.approx_delay_quantiles_by_state(spark, mid_dir).collect():
        values = exact[r.customer_state]
        assert r.orders == len(values)
        assert _position_ok(values, r.p50_delay_days, 0.5)
        assert _position_ok(values, r.p90_delay_days, 0.9)


def test_transit_quantiles_are_near_their_rank(spark, mid_dir):
    star = warehouse_for(spark, mid_dir).star
    rows = star.where(F.col("transit_days").isNotNull() & F.col("purchase_date_sk").isNotNull())
    exact = {(r.year, r.month): sorted(r.v) for r in
             rows.groupBy("year", "month").agg(F.collect_list("transit_days").alias("v")).collect()}
    for r in jobs.approx_transit_quantiles_by_month(spark, mid_dir).collect():
        values = exact[(r.year, r.month)]
        assert r.items == len(values)
        assert _position_ok(values, r.p50_transit_days, 0.5)
        assert _position_ok(values, r.p90_transit_days, 0.9)


def test_late_classifier_ranks_at_least_as_well_as_state_rate(spark, mid_dir):
    orders = models.order_features(warehouse_for(spark, mid_dir).star)
    scored = models.late_delivery_classifier(spark, mid_dir)
    cut = F.lit(models.CUTOFF).cast("timestamp_ntz")
    train = orders.where(F.col("purchase_ts") < cut)
    base = train.groupBy("customer_state").agg(F.avg("label").alias("baseline"))
    prior = train.agg(F.avg("label")).collect()[0][0]
    held_out = (orders.where(F.col("purchase_ts") >= cut).join(scored, "order_nk")
                .join(base, "customer_state", "left").fillna({"baseline": prior}))
    assert held_out.count() == orders.where(F.col("purchase_ts") >= cut).count()
    assert held_out.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    assert auc.setRawPredictionCol("late_probability").evaluate(held_out) >= \
        auc.setRawPredictionCol("baseline").evaluate(held_out)
    again = models.late_delivery_classifier(spark, mid_dir)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_review_model_beats_training_mean(spark, mid_dir):
    orders = models.order_features(warehouse_for(spark, mid_dir).star)
    predicted = models.review_score_from_delivery(spark, mid_dir)
    cut = F.lit(models.CUTOFF).cast("timestamp_ntz")
    mean = (orders.where((F.col("purchase_ts") < cut) & F.col("review_score").isNotNull())
            .agg(F.avg(F.col("review_score").cast("double"))).collect()[0][0])
    held_out = (orders.join(predicted, "order_nk")
                .withColumn("y", F.col("review_score").cast("double"))
                .withColumn("mean", F.lit(mean)))
    assert held_out.where((F.col("predicted_review") < 1) | (F.col("predicted_review") > 5)).count() == 0
    rmse = RegressionEvaluator(labelCol="y", metricName="rmse")
    assert rmse.setPredictionCol("predicted_review").evaluate(held_out) < \
        rmse.setPredictionCol("mean").evaluate(held_out)


def test_delivery_zones_cover_located_zips(spark, mid_dir):
    zones = models.delivery_zone_clusters(spark, mid_dir)
    rows = zones.collect()
    assert len({r.zip_code for r in rows}) == len(rows) > 0
    assert {r.zone for r in rows} <= set(range(12))
