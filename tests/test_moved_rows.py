"""How much the warehouse and its reports move, and that compact ids keep every text apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelstar.functions.ids import packed_id, unpacked_id
from parcelstar.plans.warehouse import build_frames
from parcelstar.sources.raw import read_staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_keep_every_text_apart(spark):
    # Made-up ids: hex digits of several lengths, other texts near 16 bytes, and texts that look like endings.
    hexes = "0123456789abcdef" * 2
    texts = [hexes, hexes.upper(), hexes[:-1], hexes[:-1] + "\n", hexes[:-1] + "g", hexes + "00", "", "a", "é" * 7 + "x",
             "x" * 14, "x" * 15, "x" * 15 + "\x01", "x" * 15 + "\x00", "x" * 16, "x" * 17, "é" * 32, None]
    df = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed_id(F.col("id")).alias("packed"))
    rows = df.select("id", "packed", unpacked_id(F.col("packed")).alias("again")).collect()
    assert [r.again for r in rows] == texts
    assert len({None if r.packed is None else bytes(r.packed) for r in rows}) == len(texts)
    assert len(rows[0].packed) == 16


def test_small_dimensions_join_after_orders_and_lines_have_met(spark, small_dir):
    star = build_frames(spark, read_staging(spark, small_dir)).star
    plan = star._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {name: min(line.index("Join") for line in plan if "Join" in line and name in line)
             for name in ("seller_id#", "customer_zip#", "order_id#")}
    assert max(depth["seller_id#"], depth["customer_zip#"]) < depth["order_id#"]


def test_customer_keys_need_one_shuffle(spark, monkeypatch):
    from parcelstar.operators import dimensions

    monkeypatch.setattr(dimensions, "with_surrogate_key", lambda df, name, order_by: df.orderBy(*order_by))
    people = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "customer_unique_id string")
    keyed = dimensions.dim_customer(people)
    assert _plan(keyed).count("Exchange ") == 1
    assert [r.customer_nk for r in keyed.collect()] == ["a", "b"]


def test_repeat_purchases_move_compact_customer_ids(spark):
    from parcelstar.plans.reports import repeat_purchase_after_late

    star = spark.createDataFrame([], "order_nk string, customer_nk string, purchase_ts timestamp_ntz, is_late boolean")
    assert "hashpartitioning(customer_nk" not in repeat_purchase_after_late(star)._jdf.queryExecution().sparkPlan().toString() \
        + _plan(repeat_purchase_after_late(star.repartition(3)))


def _counted(df, rows_read):
    """``df``, adding the rows that are read from it to an accumulator."""
    def run(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch
    return df.mapInArrow(run, df.schema)


def test_delivery_zones_compute_their_input_once(spark):
    from parcelstar.plans.models import delivery_zones

    profile = spark.range(60).select(
        F.col("id").cast("int").alias("zip_code"), (F.col("id") % 7).cast("double").alias("latitude"),
        (F.col("id") % 5).cast("double").alias("longitude"), F.lit(1).alias("orders"),
        (F.col("id") % 3).cast("double").alias("avg_transit_days"))
    read = spark.sparkContext.accumulator(0)
    assert len(delivery_zones(_counted(profile, read), zones=3).collect()) == 60
    assert read.value <= 2 * 60  # a checkpoint may read its rows twice


def test_late_probability_computes_its_orders_once(spark, small_dir):
    from parcelstar.plans.models import late_probability, order_features
    from parcelstar.plans.warehouse import warehouse_for

    orders = order_features(warehouse_for(spark, small_dir).star)
    read = spark.sparkContext.accumulator(0)
    late_probability(_counted(orders, read)).collect()
    assert 0 < read.value <= 2 * orders.count()


def test_seller_estimates_keep_sketches_that_grow(spark, small_dir):
    from parcelstar.plans import jobs

    # A fixed-size sketch takes the same memory for a seller with one order as for the largest.
    plan = _plan(jobs.approx_orders_by_seller(spark, small_dir))
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_upsert_builds_no_star_of_the_whole_history(spark, small_dir, monkeypatch):
    from parcelstar.plans import warehouse
    from parcelstar.streaming import jobs

    def refuse(*args):
        raise AssertionError("the whole star was written")

    warehouse.clear_warehouse_cache()
    monkeypatch.setattr(warehouse, "materialize_star", refuse)
    assert jobs.incremental_fact_upsert(spark, small_dir).count() > 0
