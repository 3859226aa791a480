"""Predictive jobs on the delivered-order population, with Spark ML.

Features are computed with DataFrame expressions at order grain (one
aggregate over the star, grouped by order), so training and scoring run on
the cluster. Time splits follow purchase time: models learn from orders
bought before a cut-off and score the orders bought on or after it. Every
model is compared on a later slice of the training period against the
simple baseline it must beat, and the better of the two is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.functions.delivery import day_count
from parcelstar.operators.dimensions import merge_category_column
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.plans.warehouse import warehouse_for
from parcelstar.session import ensure_checkpoint_dir

CUTOFF = "2018-05-01"
VALIDATION_MONTHS = 2
SEED = 17


def _settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, since fitting reads it many times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def order_features(star: DataFrame) -> DataFrame:
    """One row per order: label columns and the facts known at purchase time."""
    return star.groupBy("order_nk").agg(
        F.min("purchase_ts").alias("purchase_ts"),
        F.max("estimated_ts").alias("estimated_ts"),
        F.max("is_late").alias("is_late"),
        F.max("review_score").alias("review_score"),
        F.max("delay_days").alias("delay_days"),
        F.max("handoff_days").alias("handoff_days"),
        F.max("transit_days").alias("transit_days"),
        F.bool_or("missed_sla").alias("any_missed_sla"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_total"),
        F.coalesce(F.max("customer_state"), F.lit("?")).alias("customer_state"),
        F.coalesce(F.min("seller_state"), F.lit("?")).alias("seller_state"),
        F.coalesce(F.min(merge_category_column(F.col("category"))), F.lit("?")).alias("category"),
        F.count_distinct("seller_nk").alias("sellers"),
        F.min("seller_nk").alias("main_seller"),
    ).withColumns({
        "promised_days": F.coalesce(day_count(F.col("estimated_ts"), F.col("purchase_ts")),
                                    F.lit(0)).cast("double"),
        "purchase_month": F.month("purchase_ts").cast("double"),
        "purchase_weekday": F.dayofweek("purchase_ts").cast("double"),
        "label": F.col("is_late").cast("double"),
    })


def _rate_table(train: DataFrame, key: str, name: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed late rate per ``key`` among training orders (statistics of earlier orders)."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_late")) \
        .select(key, ((F.col("_late") + F.lit(prior * weight)) / (F.col("_n") + F.lit(weight)))
                .alias(name))


def _with_rates(df: DataFrame, train: DataFrame) -> DataFrame:
    """Late rates of earlier (training) orders by state, seller state, seller and category.

    The customer-state rate is the plain share (the baseline score); the
    others are smoothed towards the overall rate so thin groups stay near it.
    """
    prior = train.agg(F.avg("label")).collect()[0][0] or 0.0
    plain = train.groupBy("customer_state").agg(F.avg("label").alias("state_late_rate"))
    out = df.join(broadcast_if_small(_settled(plain)), "customer_state", "left") \
        .fillna({"state_late_rate": prior})
    for key, name in (("seller_state", "seller_state_rate"), ("main_seller", "seller_late_rate"),
                      ("category", "category_late_rate")):
        rates = _rate_table(train, key, name, prior)
        out = out.join(broadcast_if_small(_settled(rates)), key, "left").fillna({name: prior})
    return _logits(out)


def _with_earlier_rates(train: DataFrame) -> DataFrame:
    """Training orders with the same rates, each taken over the orders of earlier months only.

    A rate that held an order's own outcome would tell the model what it has to
    predict. Orders of the first month have no earlier ones and are left out.
    """
    train = train.withColumn("_month", F.date_trunc("month", "purchase_ts"))

    def earlier(*keys: str) -> DataFrame:
        past = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
        months = train.groupBy(*keys, "_month").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_late"))
        return months.select(*keys, "_month", F.sum("_n").over(past).alias("_n"), F.sum("_late").over(past).alias("_late"))

    prior = earlier().where("_n > 0").select("_month", (F.col("_late") / F.col("_n")).alias("_prior"))
    out = train.join(F.broadcast(prior), "_month")  # a row per month
    for key, name, weight in (("customer_state", "state_late_rate", 0.0), ("seller_state", "seller_state_rate", 20.0),
                              ("main_seller", "seller_late_rate", 20.0), ("category", "category_late_rate", 20.0)):
        rate = F.try_divide(F.col("_late") + F.col("_prior") * weight, F.col("_n") + weight)
        out = (out.join(broadcast_if_small(_settled(earlier(key))), [key, "_month"], "left")
               .withColumn(name, F.coalesce(rate, "_prior")).drop("_n", "_late"))
    return _logits(out)


_CLASSIFIER_ORDERS = ["order_nk", "purchase_ts", "label", "customer_state", "seller_state", "main_seller", "category",
                      "promised_days", "items", "freight_total", "sellers"]
_RATE_COLUMNS = ["state_late_rate", "seller_state_rate", "seller_late_rate", "category_late_rate"]
_CLASSIFIER_INPUTS = [f"{c}_logit" for c in _RATE_COLUMNS] + [
    "promised_days", "items", "log_freight", "sellers"]


def _logits(df: DataFrame) -> DataFrame:
    eps = 1e-4
    cols = {}
    for c in _RATE_COLUMNS:
        p = F.least(F.greatest(F.col(c), F.lit(eps)), F.lit(1 - eps))
        cols[f"{c}_logit"] = F.log(p / (1 - p))
    cols["log_freight"] = F.log1p(F.col("freight_total"))
    return df.withColumns(cols)


def _late_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=_CLASSIFIER_INPUTS, outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, model])


def _fitted(train: DataFrame) -> PipelineModel:
    """The pipeline fitted to training orders with the rates of earlier months."""
    return _late_pipeline().fit(_settled(_with_earlier_rates(train).select("label", *_CLASSIFIER_INPUTS)))


def _auc(df: DataFrame, score: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(df)


def _shift_months(day: str, months: int) -> str:
    d = dt.date.fromisoformat(day)
    total = d.year * 12 + d.month - 1 - months
    return dt.date(total // 12, total % 12 + 1, 1).isoformat()


def _tie_width(train: DataFrame) -> float:
    """Half the smallest gap between distinct state late rates (bounded by the state count)."""
    per_state = train.groupBy("customer_state").agg(F.avg("label").alias("rate"))
    rates = sorted({r["rate"] for r in per_state.collect() if r["rate"] is not None})
    gaps = [b - a for a, b in zip(rates, rates[1:]) if b > a]
    return min(gaps) / 2 if gaps else 1e-6


def _refined(base: F.Column, model_p: F.Column, width: float) -> F.Column:
    """State rate first; the model only orders orders that share a state rate."""
    return base + F.lit(width) * (model_p - F.lit(0.5))


def late_probability(orders: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Late probability for orders bought on or after ``cutoff``, learned from earlier orders.

    Most of the signal is regional: the late rate of the customer's state
    among earlier orders. A logistic model over seller, seller-state and
    category late rates, promised days, items and freight refines that rate
    within a state, by less than the gap between any two state rates, so
    it reorders only orders of the same state. The refinement is kept when it
    ranks the last training months better than the state rate alone.
    """
    orders = _settled(orders.select(*_CLASSIFIER_ORDERS))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = orders.where(F.col("purchase_ts") < cut)
    test = orders.where(F.col("purchase_ts") >= cut)

    valid_cut = F.lit(_shift_months(cutoff, VALIDATION_MONTHS)).cast("timestamp_ntz")
    fit_part = train.where(F.col("purchase_ts") < valid_cut)
    valid_part = train.where(F.col("purchase_ts") >= valid_cut)
    refine = False
    if (fit_part.select("label").distinct().count() == 2
            and valid_part.select("label").distinct().count() == 2):
        width = _tie_width(fit_part)
        fitted = _fitted(fit_part)
        scored = _settled(fitted.transform(_with_rates(valid_part, fit_part)).select(
            "label", "state_late_rate",
            _refined(F.col("state_late_rate"), vector_to_array("probability")[1], width).alias("refined")))
        refine = _auc(scored, "refined") > _auc(scored, "state_late_rate")

    test_ready = _with_rates(test, train)
    if refine:
        width = _tie_width(train)
        fitted = _fitted(train)
        result = fitted.transform(test_ready).withColumn(
            "late_probability",
            _refined(F.col("state_late_rate"), vector_to_array("probability")[1], width))
    else:
        result = test_ready.withColumn("late_probability", F.col("state_late_rate"))
    return result.select("order_nk", F.least(F.greatest(F.col("late_probability").cast("double"),
                                                        F.lit(0.0)), F.lit(1.0))
                         .alias("late_probability"))


_REVIEW_NUMERIC = ["is_late_d", "delay_pos", "delay_filled", "handoff_filled", "transit_filled",
                   "missed_d", "items", "price_total", "freight_total"]


def predicted_reviews(orders: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predicted review score (1 to 5) for reviewed orders bought on or after ``cutoff``."""
    prepared = orders.where(F.col("review_score").isNotNull()).withColumns({
        "review": F.col("review_score").cast("double"),
        "is_late_d": F.col("is_late").cast("double"),
        "delay_filled": F.coalesce(F.col("delay_days"), F.lit(0)).cast("double"),
        "delay_pos": F.greatest(F.coalesce(F.col("delay_days"), F.lit(0)), F.lit(0)).cast("double"),
        "handoff_filled": F.coalesce(F.col("handoff_days"), F.lit(0)).cast("double"),
        "transit_filled": F.coalesce(F.col("transit_days"), F.lit(0)).cast("double"),
        "missed_d": F.col("any_missed_sla").cast("double"),
    })
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = prepared.where(F.col("purchase_ts") < cut)
    test = prepared.where(F.col("purchase_ts") >= cut)
    mean = train.agg(F.avg("review")).collect()[0][0] or 3.0

    state = StringIndexer(inputCol="customer_state", outputCol="state_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=_REVIEW_NUMERIC + ["state_vec"], outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="review", maxIter=30, maxDepth=4,
                         stepSize=0.1, seed=SEED)
    pipeline = Pipeline(stages=[state, onehot, assembler, model])

    valid_cut = F.lit(_shift_months(cutoff, VALIDATION_MONTHS)).cast("timestamp_ntz")
    fit_part = train.where(F.col("purchase_ts") < valid_cut)
    valid_part = train.where(F.col("purchase_ts") >= valid_cut)
    use_model = True
    if fit_part.limit(1).count() and valid_part.limit(1).count():
        scored = pipeline.fit(fit_part).transform(valid_part).withColumn(
            "baseline", F.lit(fit_part.agg(F.avg("review")).collect()[0][0]))
        rmse = RegressionEvaluator(labelCol="review", metricName="rmse")
        use_model = (rmse.setPredictionCol("prediction").evaluate(scored)
                     <= rmse.setPredictionCol("baseline").evaluate(scored))
    if use_model and train.limit(1).count():
        result = pipeline.fit(train).transform(test)
    else:
        result = test.withColumn("prediction", F.lit(mean))
    return result.select("order_nk", F.least(F.greatest(F.col("prediction"), F.lit(1.0)),
                                             F.lit(5.0)).alias("predicted_review"))


def zip_delivery_profile(warehouse_star: DataFrame, geography: DataFrame) -> DataFrame:
    """Per customer zip with a location: centroid and mean transit days of its orders."""
    per_order = warehouse_star.groupBy("order_nk").agg(
        F.max("customer_geo_sk").alias("geography_sk"), F.max("transit_days").alias("transit"))
    per_zip = per_order.where(F.col("geography_sk").isNotNull()).groupBy("geography_sk").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("transit").alias("avg_transit_days"))
    return (geography.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .join(per_zip, "geography_sk", "inner")
            .select("zip_code", F.col("latitude").cast("double").alias("latitude"),
                    F.col("longitude").cast("double").alias("longitude"), "orders",
                    F.coalesce(F.col("avg_transit_days"), F.lit(0.0)).alias("avg_transit_days")))


def delivery_zones(profile: DataFrame, zones: int = 12, max_iter: int = 100) -> DataFrame:
    """Zips grouped into delivery zones by location and transit time (k-means).

    Features are standardized so degrees and days weigh alike; k-means runs
    until the centres move less than its tolerance (stable zones) or
    ``max_iter`` rounds pass.
    """
    assembler = VectorAssembler(inputCols=["latitude", "longitude", "avg_transit_days"],
                                outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="zone", k=zones, maxIter=max_iter,
                    tol=1e-6, seed=SEED)
    profile = _settled(profile)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(profile)
    return fitted.transform(profile).select(
        "zip_code", F.col("zone").cast("int").alias("zone"), "latitude", "longitude", "orders",
        "avg_transit_days")


# ---------------------------------------------------------------- entry points

def late_delivery_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_probability(order_features(warehouse_for(spark, raw_dir).star))


def review_score_from_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return predicted_reviews(order_features(warehouse_for(spark, raw_dir).star))


def delivery_zone_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse_for(spark, raw_dir)
    return delivery_zones(zip_delivery_profile(w.star, w.dims.geography))
