"""Validation of a built warehouse and profiling of the raw tables.

Each check is a count computed by Spark; nothing is collected row by row.
Checks over the fact run as one aggregate where they can, orphan checks as
anti-joins against the dimension keys, and the results are stacked into
rows with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.delivery import is_delivered_order, is_delivered_status
from parcelstar.operators.joins import fits_broadcast

# Foreign keys of the fact checked for orphans: dimension name, fact column,
# dimension table and its key column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("product", "product_sk", "dim_product", "product_sk"),
    ("customer", "customer_sk", "dim_customer", "customer_sk"),
    ("seller", "seller_sk", "dim_seller", "seller_sk"),
    ("date", "purchase_date_sk", "dim_date", "date_sk"),
)

# Declared maximum text lengths, in characters, of warehouse string columns.
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("dim_date", "month_name", 20), ("dim_date", "day_name", 20),
    ("dim_geography", "city", 100), ("dim_geography", "state", 10),
    ("dim_customer", "customer_nk", 50), ("dim_product", "product_nk", 50),
    ("dim_product", "category", 50), ("dim_seller", "seller_nk", 50),
    ("fact_order_item", "order_nk", 50),
)

# Required (NOT NULL) columns besides every column of dim_date.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dim_customer", "customer_nk"), ("dim_product", "product_nk"), ("dim_seller", "seller_nk"),
    ("fact_order_item", "order_nk"), ("fact_order_item", "order_item_nk"),
    ("dim_geography", "zip_code"),
)

PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_date", "date_sk"), ("dim_geography", "geography_sk"), ("dim_customer", "customer_sk"),
    ("dim_product", "product_sk"), ("dim_seller", "seller_sk"),
    ("fact_order_item", "order_item_sk"),
)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _rows(*pairs: tuple[str, Column], label: str, value: str, source: DataFrame) -> DataFrame:
    """Turn one-row aggregates into (label, value) rows with ``stack``."""
    args = ", ".join(f"'{name}', `{name}`" for name, _ in pairs)
    one = source.agg(*[expr.alias(name) for name, expr in pairs])
    return one.selectExpr(f"stack({len(pairs)}, {args}) as (`{label}`, `{value}`)")


def qualifying_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines (repeats counted) of orders that reach the fact."""
    delivered = order_headers.where(is_delivered_order(
        F.col("order_status"), F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date"))).select("order_id")
    return order_lines.select("order_id").join(delivered, "order_id", "left_semi")


def date_coverage(dim_date: DataFrame) -> DataFrame:
    """One row: the calendar's row count, earliest and latest day."""
    return dim_date.agg(F.count(F.lit(1)).alias("row_count"),
                        F.min("full_date").alias("earliest"), F.max("full_date").alias("latest"))


def reconcile_rows(fact: DataFrame, order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Fact rows against qualifying source lines: (label, row_count), two rows."""
    fact_count = fact.agg(F.lit("fact").alias("label"), F.count(F.lit(1)).alias("row_count"))
    source_count = qualifying_lines(order_lines, order_headers).agg(
        F.lit("source").alias("label"), F.count(F.lit(1)).alias("row_count"))
    return fact_count.unionByName(source_count)


def orphan_counts(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL product, customer, seller or date key has no dimension row.

    A dimension proven small is broadcast and the fact's key column is
    checked where it lies, without a shuffle. Otherwise the fact's rows are
    first counted per key (partially, before the shuffle), so the anti join
    moves one row per distinct key and a key holding many rows costs no
    more than any other.
    """
    parts = []
    for label, fact_col, dim_name, dim_col in FOREIGN_KEYS:
        keys = dims[dim_name].select(F.col(dim_col).alias(fact_col)).distinct()
        present = fact.select(fact_col).where(F.col(fact_col).isNotNull())
        if fits_broadcast(keys):
            orphan_rows = present.join(F.broadcast(keys), fact_col, "left_anti") \
                .agg(F.count(F.lit(1)).alias("orphan_rows"))
        else:
            per_key = present.groupBy(fact_col).agg(F.count(F.lit(1)).alias("_rows"))
            orphan_rows = per_key.join(keys, fact_col, "left_anti").agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
        parts.append(orphan_rows.select(F.lit(label).alias("dimension"), "orphan_rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def null_counts(fact: DataFrame) -> DataFrame:
    """One row: total rows and NULL counts of the six foreign keys and the review score."""
    cols = ["customer_sk", "product_sk", "seller_sk", "purchase_date_sk", "customer_geo_sk",
            "seller_geo_sk", "review_score"]
    return fact.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[_count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def measure_ranges(fact: DataFrame) -> DataFrame:
    """One row: price, delay and review ranges; late and SLA-missing item counts."""
    return fact.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("delay_days").alias("min_delay_days"), F.max("delay_days").alias("max_delay_days"),
        F.min("review_score").alias("min_review"), F.max("review_score").alias("max_review"),
        _count_if(F.col("is_late")).alias("late_items"),
        _count_if(F.col("missed_sla")).alias("sla_missing_items"),
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL key values occurring in two or more rows: (table_name, key_value, row_count)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count")
    )


def duplicate_natural_keys(tables: Mapping[str, DataFrame], dim_geography: DataFrame) -> DataFrame:
    """Repeated keys in the tables that feed dimension lookups."""
    checks = [
        duplicate_keys(tables["merchants"], "seller_id", "merchants"),
        duplicate_keys(tables["catalog_products"], "product_id", "catalog_products"),
        duplicate_keys(tables["category_names"], "product_category_name", "category_names"),
        duplicate_keys(tables["shoppers"], "customer_id", "shoppers"),
        duplicate_keys(dim_geography, "zip_code", "dim_geography"),
    ]
    result = checks[0]
    for part in checks[1:]:
        result = result.unionByName(part)
    return result


def constraint_violations(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per primary key, required column, text length and foreign key.

    ``warehouse`` maps dim_date, dim_geography, dim_customer, dim_product,
    dim_seller and fact_order_item to their tables. One aggregate per table
    computes all of that table's counts.
    """
    per_table: dict[str, list[tuple[str, Column]]] = {name: [] for name in warehouse}
    for table, key in PRIMARY_KEYS:
        per_table[table].append((f"pk:{table}", F.count(F.lit(1)) - F.count_distinct(F.col(key))))
    required = [("dim_date", c) for c in warehouse["dim_date"].columns] + list(REQUIRED_COLUMNS)
    for table, col in required:
        per_table[table].append((f"notnull:{table}.{col}", _count_if(F.col(col).isNull())))
    for table, col, limit in LENGTH_LIMITS:
        per_table[table].append((f"length:{table}.{col}",
                                 _count_if(F.char_length(F.col(col)) > limit)))
    parts = [
        _rows(*[(n, e.cast("long")) for n, e in exprs], label="constraint_name",
              value="violations", source=warehouse[table])
        for table, exprs in per_table.items() if exprs
    ]
    fact = warehouse["fact_order_item"]
    dims = {name: df for name, df in warehouse.items() if name != "fact_order_item"}
    orphans = orphan_counts(fact, dims)
    names = {label: f"fk:fact_order_item.{col}" for label, col, _, _ in FOREIGN_KEYS}
    mapping = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    parts.append(orphans.select(F.element_at(mapping, F.col("dimension")).alias("constraint_name"),
                                F.col("orphan_rows").alias("violations")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def validation_report(fact: DataFrame, dims: Mapping[str, DataFrame], order_lines: DataFrame,
                      order_headers: DataFrame, delay_bound: int = 200) -> DataFrame:
    """Every expectation as (check, observed, severity, passed).

    Errors and warnings pass when their count is 0; info checks always pass.
    A failed error check blocks publishing.
    """
    severity = {
        "reconcile_rows": "error", "orphan_product": "error", "orphan_customer": "error",
        "orphan_seller": "error", "orphan_date": "error", "null_product_key": "error",
        "null_customer_key": "error", "null_seller_key": "error", "null_date_key": "error",
        "duplicate_zip": "error", "negative_price": "error", "review_out_of_range": "error",
        "delay_out_of_range": "warning", "null_customer_geo_key": "info",
        "null_seller_geo_key": "info", "null_review_score": "info",
    }
    fact_checks = _rows(
        ("_fact_rows", F.count(F.lit(1)).cast("long")),
        ("null_product_key", _count_if(F.col("product_sk").isNull())),
        ("null_customer_key", _count_if(F.col("customer_sk").isNull())),
        ("null_seller_key", _count_if(F.col("seller_sk").isNull())),
        ("null_date_key", _count_if(F.col("purchase_date_sk").isNull())),
        ("negative_price", _count_if(F.col("price") < 0)),
        ("review_out_of_range", _count_if((F.col("review_score") < 1) | (F.col("review_score") > 5))),
        ("delay_out_of_range", _count_if((F.col("delay_days") < -delay_bound)
                                         | (F.col("delay_days") > delay_bound))),
        ("null_customer_geo_key", _count_if(F.col("customer_geo_sk").isNull())),
        ("null_seller_geo_key", _count_if(F.col("seller_geo_sk").isNull())),
        ("null_review_score", _count_if(F.col("review_score").isNull())),
        label="check", value="observed", source=fact,
    )
    source_rows = qualifying_lines(order_lines, order_headers).agg(
        F.lit("_source_rows").alias("check"), F.count(F.lit(1)).cast("long").alias("observed"))
    counts = fact_checks.unionByName(source_rows)
    reconcile = counts.agg(
        F.lit("reconcile_rows").alias("check"),
        F.abs(F.sum(F.when(F.col("check") == "_fact_rows", F.col("observed")))
              - F.sum(F.when(F.col("check") == "_source_rows", F.col("observed"))))
        .cast("long").alias("observed"))
    orphans = orphan_counts(fact, dims).select(
        F.concat(F.lit("orphan_"), F.col("dimension")).alias("check"),
        F.col("orphan_rows").cast("long").alias("observed"))
    dup_zip = (dims["dim_geography"].groupBy("zip_code").count().where(F.col("count") > 1)
               .agg(F.lit("duplicate_zip").alias("check"),
                    F.count(F.lit(1)).cast("long").alias("observed")))
    rows = (counts.where(~F.col("check").startswith("_"))
            .unionByName(reconcile).unionByName(orphans).unionByName(dup_zip))
    sev = F.create_map(*[F.lit(x) for pair in severity.items() for x in pair])
    return rows.select(
        "check", "observed",
        F.element_at(sev, F.col("check")).alias("severity"),
        (F.element_at(sev, F.col("check")) == "info") | (F.col("observed") == 0)).toDF(
        "check", "observed", "severity", "passed")


# ---------------------------------------------------------------- profiling

def multi_address_customers(shoppers: DataFrame) -> DataFrame:
    """People whose orders carry two or more distinct zip prefixes."""
    return (
        shoppers.where(F.col("customer_zip_code_prefix").isNotNull())
        .select("customer_unique_id", "customer_zip_code_prefix").distinct()
        .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("zip_count"))
        .where(F.col("zip_count") > 1)
    )


def missing_coordinates(zip_locations: DataFrame) -> DataFrame:
    """Location rows missing a latitude or longitude, against all rows."""
    return zip_locations.agg(
        _count_if(F.col("geolocation_lat").isNull() | F.col("geolocation_lng").isNull())
        .alias("missing_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def untranslated_products(dim_product: DataFrame) -> DataFrame:
    """Product rows with no English category, their total and share."""
    return dim_product.agg(
        _count_if(F.col("category").isNull()).alias("untranslated"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("share", F.try_divide(F.col("untranslated").cast("double"),
                                       F.col("total").cast("double")))


def unmatched_zips(shoppers: DataFrame, merchants: DataFrame, zip_locations: DataFrame) -> DataFrame:
    """Distinct customer and seller zip prefixes with no location row."""
    known = zip_locations.select(F.col("geolocation_zip_code_prefix").alias("zip")).distinct()

    def role(df: DataFrame, col: str, name: str) -> DataFrame:
        zips = df.select(F.col(col).alias("zip")).where(F.col("zip").isNotNull()).distinct()
        return zips.join(known, "zip", "left_anti").agg(
            F.lit(name).alias("role"), F.count(F.lit(1)).alias("unmatched_zips"))

    return role(shoppers, "customer_zip_code_prefix", "customer").unionByName(
        role(merchants, "seller_zip_code_prefix", "seller"))


def zip_state_conflicts(zip_locations: DataFrame) -> DataFrame:
    """Zip prefixes whose rows name two or more distinct states, with the sorted states.

    Rows are first reduced to distinct (zip, state) pairs, so the list per zip
    is bounded by the number of states, not by the zip's row count.
    """
    pairs = (zip_locations.where(F.col("geolocation_state").isNotNull())
             .select(F.col("geolocation_zip_code_prefix").alias("zip_code"),
                     F.col("geolocation_state").alias("state")).distinct())
    return (
        pairs.groupBy("zip_code")
        .agg(F.count(F.lit(1)).alias("state_count"), F.sort_array(F.collect_list("state")).alias("states"))
        .where(F.col("state_count") > 1)
    )


def seller_city_anomalies(merchants: DataFrame) -> DataFrame:
    """Seller rows whose city holds an '@' or a digit (not a city name)."""
    return (merchants.where(F.col("seller_city").rlike("[@0-9]"))
            .select("seller_id", "seller_city"))


def delivered_order_population(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and their lines by outcome: in the fact, or the first reason they are not."""
    reason = (
        F.when(~F.coalesce(is_delivered_status(F.col("order_status")), F.lit(False)),
               F.lit("not_delivered"))
        .when(F.col("order_delivered_carrier_date").isNull(), F.lit("no_carrier_time"))
        .when(F.col("order_delivered_customer_date").isNull(), F.lit("no_arrival_time"))
        .otherwise(F.lit("in_fact"))
    )
    # Lines are counted per order first, so the join carries one row per order.
    lines = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        order_headers.select("order_id", reason.alias("reason"))
        .join(lines, "order_id", "left")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"))
    )


def category_label_near_duplicates(category_names: DataFrame,
                                   column: str = "product_category_name_english") -> DataFrame:
    """Pairs of distinct labels at Levenshtein distance exactly 1.

    Candidates come from a deletion index rather than from all pairs: two
    labels one edit apart share a key, either the shorter label itself and
    the longer one with one character deleted (insertion or deletion), or both
    with the character at the same position deleted (substitution). Every
    candidate is then confirmed with ``levenshtein``, so the result is exact.
    """
    labels = category_names.select(F.col(column).alias("label")).where(
        F.col("label").isNotNull()).distinct()
    length = F.char_length("label")
    deletions = labels.select(
        "label", F.explode(F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).alias("pos")
    ).where(F.char_length("label") > 0).select(
        "label", "pos",
        F.concat(F.substring("label", 1, F.col("pos") - 1),
                 F.expr("substring(label, pos + 1)")).alias("key"))
    itself = labels.select("label", F.lit(0).alias("pos"), F.col("label").alias("key"))
    index = deletions.unionByName(itself)
    a, b = index.alias("a"), index.alias("b")
    joined = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.label") < F.col("b.label"))
                    & ((F.col("a.pos") == F.col("b.pos")) | (F.col("a.pos") == 0)
                       | (F.col("b.pos") == 0)))
    return (
        joined.select(F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"))
        .distinct()
        .where(F.levenshtein("label_a", "label_b") == 1)
    )


def table_counts(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None,
                 label: str = "table_name") -> DataFrame:
    """Row count of each named table: (table_name, row_count)."""
    selected = list(names or tables)
    parts = [tables[n].agg(F.lit(n).alias(label), F.count(F.lit(1)).alias("row_count"))
             for n in selected]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def calendar_coverage(order_headers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: the calendar's span against the purchases, and orders it cannot key.

    A purchase outside the date dimension gets a NULL date key, which blocks
    publishing; this shows how far purchases reach beyond the calendar.
    """
    calendar = dim_date.agg(F.min("full_date").alias("calendar_start"),
                            F.max("full_date").alias("calendar_end"),
                            F.count(F.lit(1)).alias("calendar_days"))
    purchase = F.to_date("order_purchase_timestamp")
    bounds = calendar.collect()[0]
    outside = (purchase < F.lit(bounds["calendar_start"])) | (purchase > F.lit(bounds["calendar_end"]))
    orders = order_headers.agg(
        F.min(purchase).alias("first_purchase"), F.max(purchase).alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        _count_if(outside).alias("orders_outside_calendar"),
        _count_if(outside & is_delivered_order(
            F.col("order_status"), F.col("order_delivered_carrier_date"),
            F.col("order_delivered_customer_date"))).alias("delivered_orders_outside_calendar"))
    return orders.select(
        F.lit(bounds["calendar_start"]).alias("calendar_start"),
        F.lit(bounds["calendar_end"]).alias("calendar_end"),
        F.lit(bounds["calendar_days"]).cast("long").alias("calendar_days"), "*")
