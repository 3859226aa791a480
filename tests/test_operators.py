"""Operator properties: keys, staging, near-duplicate labels, invariants, plans."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.operators.keys import with_row_key, with_surrogate_key
from parcelstar.operators.measures import measures
from parcelstar.operators.quality import category_label_near_duplicates
from parcelstar.plans import jobs
from parcelstar.plans.warehouse import warehouse_for
from parcelstar.sources.raw import read_raw_table


def test_surrogate_key_equals_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 5000).cast("string").alias("nk"))
    keyed = with_surrogate_key(df.repartition(9), "sk", ["nk"])
    expected = df.select("nk", F.row_number().over(Window.orderBy("nk")).cast("long").alias("rn"))
    mismatches = keyed.join(expected, "nk").where(F.col("sk") != F.col("rn")).count()
    assert mismatches == 0 and keyed.count() == 5000


def test_row_key_is_dense_and_unique(spark):
    df = spark.range(0, 3000, numPartitions=7).repartition(5, "id")
    keyed = with_row_key(df, "k")
    stats = keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).collect()[0]
    assert tuple(stats) == (1, 3000, 3000)


def test_staging_binds_csv_columns_by_name_and_nulls_bad_values(spark, scratch):
    folder = os.path.join(scratch, "csv_raw")
    os.makedirs(folder, exist_ok=True)
    # Made-up rows with shuffled columns, an extra column and values that do not fit.
    with open(os.path.join(folder, "merchants.csv"), "w", encoding="utf-8") as fh:
        fh.write("seller_state,extra,seller_id,seller_zip_code_prefix,seller_city\n")
        fh.write("SP,x1,s1,01037,sao paulo\n")
        fh.write("RJ,x2,s2,not-a-zip,rio\n")
    df = read_raw_table(spark, folder, "merchants", fmt="csv")
    assert df.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "extra"]
    rows = sorted(df.collect())
    assert [tuple(r) for r in rows] == [("s1", 1037, "sao paulo", "SP", "x1"),
                                        ("s2", None, "rio", "RJ", "x2")]


def test_near_duplicate_labels_match_brute_force(spark):
    # Made-up labels covering substitution, insertion, deletion, accents and repeats.
    labels = ["home_comfort", "home_confort", "home_comforts", "ome_comfort", "casa", "casas",
              "cása", "casa", "a", "b", "", "ab", "ba", "abc", "acb", "xyz"]
    df = spark.createDataFrame([(x,) for x in labels], "product_category_name_english string")
    got = {(r.label_a, r.label_b) for r in category_label_near_duplicates(df).collect()}
    pairs = spark.createDataFrame([(a, b) for a in set(labels) for b in set(labels) if a < b],
                                  "a string, b string")
    want = {(r.a, r.b) for r in pairs.where(F.levenshtein("a", "b") == 1).collect()}
    assert got == want


def test_measure_invariants(spark, small_dir):
    star = warehouse_for(spark, small_dir).star
    by_seller = measures(star, ["late_seller_caused", "late_carrier_caused", "late_orders",
                                "total_revenue"], by=["seller_nk"])
    broken = by_seller.where(
        (F.greatest(F.coalesce("late_seller_caused", F.lit(0)),
                    F.coalesce("late_carrier_caused", F.lit(0))) > F.coalesce("late_orders", F.lit(0)))
        | (F.coalesce("late_orders", F.lit(0)) > F.coalesce("late_seller_caused", F.lit(0))
           + F.coalesce("late_carrier_caused", F.lit(0))))
    assert broken.count() == 0
    total = measures(star, ["total_revenue"]).collect()[0][0]
    assert by_seller.agg(F.sum("total_revenue")).collect()[0][0] == total


def test_repeated_items_leave_order_measures_unchanged(spark, small_dir):
    star = warehouse_for(spark, small_dir).star
    names = ["total_orders", "late_rate", "avg_delay_late", "avg_review_late", "avg_review_on_time",
             "sla_miss_rate", "sellers_missing_sla", "late_seller_caused", "late_carrier_caused",
             "seller_caused_share"]
    doubled = star.unionByName(star.where(F.col("order_item_nk") == 1))
    assert measures(star, names).collect() == measures(doubled, names).collect()


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    star = warehouse_for(spark, small_dir).star
    a = sorted(measures(star, by=["customer_state"]).collect(), key=str)
    b = sorted(measures(star.repartition(3), by=["customer_state"]).collect(), key=str)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    for job in (jobs.measures_by_seller, jobs.seller_scorecard, jobs.late_rate_by_distance_band,
                jobs.category_label_near_duplicates, jobs.validate_warehouse):
        plan = _plan(job(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_outcome_comparisons_stay_on_the_jvm_and_reuse_order_buckets(spark, small_dir):
    for job in (jobs.payment_mix_by_outcome, jobs.review_text_by_outcome,
                jobs.repeat_purchase_after_late, jobs.estimate_padding_by_state,
                jobs.late_rate_by_product_weight, jobs.seller_priority_quadrant):
        plan = _plan(job(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
    # Grouping by order reads the star's buckets, so only the state step shuffles.
    padding = _plan(jobs.estimate_padding_by_state(spark, small_dir))
    assert "hashpartitioning(order_nk" not in padding
    assert "hashpartitioning(customer_state" in padding
    # Review text reads four of the seven review columns.
    reviews = _plan(jobs.review_text_by_outcome(spark, small_dir))
    assert ("ReadSchema: struct<order_id:string,review_score:int,review_comment_title:string,"
            "review_comment_message:string>") in reviews


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.seller_city_anomalies(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<seller_id:string,seller_city:string>" in plan


def test_declared_types_survive_staging(spark, small_dir):
    lines = read_raw_table(spark, small_dir, "order_lines")
    assert lines.schema["price"].dataType == T.DecimalType(19, 4)
    assert lines.schema["shipping_limit_date"].dataType == T.TimestampNTZType()


def test_shuffled_lookups_give_the_same_fact_without_rereading_it(spark):
    from parcelstar.plans.warehouse import build_frames
    from parcelstar.plans.warehouse_sql import FACT_WITHOUT_KEY_SQL
    from parcelstar.sources.raw import read_staging
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir, duck_over

    raw_dir = data_dir("sf0.01")
    spark.conf.set("parcelstar.broadcast.maxRows", "0")  # no dimension may be broadcast
    try:
        w = build_frames(spark, read_staging(spark, raw_dir))
        assert_same_rows(w.fact_rows, duck_over(raw_dir), FACT_WITHOUT_KEY_SQL)
        plan = w.star._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation [" in line]
        # Spark may read a table once more to make a runtime filter.
        assert sum("shipping_limit_date#" in line for line in scans) <= 2
        assert sum("order_purchase_timestamp#" in line for line in scans) <= 2
    finally:
        spark.conf.unset("parcelstar.broadcast.maxRows")


def test_rewritten_fact_loses_months_that_the_new_one_lacks(spark, scratch):
    from parcelstar.sources.sinks import write_fact_layout

    fact = spark.createDataFrame(
        [(20170105, True, 1, "a"), (20170203, False, 2, "b")],
        "purchase_date_sk int, is_late boolean, seller_sk long, order_nk string")
    path = os.path.join(scratch, "rewritten_fact")
    write_fact_layout(fact, path)
    write_fact_layout(fact.where("order_nk = 'b'"), path)
    assert [r["order_nk"] for r in spark.read.parquet(path).collect()] == ["b"]


def test_overall_measures_of_nothing_are_one_row_of_nulls(spark, small_dir):
    from parcelstar.operators.measures import ALL_MEASURES, measures
    from parcelstar.plans import reports
    from parcelstar.plans.warehouse import warehouse_for

    nothing = warehouse_for(spark, small_dir).star.limit(0)
    assert [tuple(r) for r in measures(nothing).collect()] == [(None,) * len(ALL_MEASURES)]
    for report in (reports.kpi_overview, reports.review_impact, reports.fault_split, reports.scorecard_total):
        rows = report(nothing).collect()
        assert len(rows) == 1 and set(rows[0]) == {None}, report.__name__


def test_orphan_counts_agree_with_and_without_broadcast(spark):
    from parcelstar.operators.quality import orphan_counts

    # Seller 1 holds 600 of 1000 rows; sellers 900.. and product 7 have no dimension row.
    fact = spark.range(0, 1000).select(
        F.when(F.col("id") % 10 == 0, F.lit(7)).otherwise(F.lit(1)).cast("long").alias("product_sk"),
        F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id")).cast("long")
        .alias("customer_sk"),
        F.when(F.col("id") < 600, F.lit(1)).otherwise(F.col("id")).cast("long").alias("seller_sk"),
        F.lit(20170101).alias("purchase_date_sk"),
    )
    dims = {
        "dim_product": spark.range(1, 4).withColumnRenamed("id", "product_sk"),
        "dim_customer": spark.range(0, 1000).withColumnRenamed("id", "customer_sk"),
        "dim_seller": spark.range(0, 900).withColumnRenamed("id", "seller_sk"),
        "dim_date": spark.createDataFrame([(20170101,)], "date_sk int"),
    }
    want = {"product": 100, "customer": 0, "seller": 100, "date": 0}
    assert dict(orphan_counts(fact, dims).collect()) == want
    spark.conf.set("parcelstar.broadcast.maxRows", "0")
    try:
        assert dict(orphan_counts(fact, dims).collect()) == want
    finally:
        spark.conf.unset("parcelstar.broadcast.maxRows")
