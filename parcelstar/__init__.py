"""Delivery-performance analytics on Spark.

Loads raw marketplace tables (orders, lines, reviews, shoppers, merchants,
products, category names, zip locations, payments), builds a star schema with
one fact row per delivered item, validates it, and computes the delivery
measures and report tables: how late delivery relates to review scores, where
lateness and revenue at risk concentrate, and whether the seller or the
carrier is at fault.

Layout:

- ``sources``   declared staging schemas, typed reads, table sinks, publishing
- ``functions`` Column expressions (delivery flags, day counts, blank-aware
  arithmetic, great-circle distance)
- ``operators`` DataFrame -> DataFrame building blocks (keys, dimensions,
  fact, measures, quality checks)
- ``plans``     composed jobs: warehouse build, validation, reports, analyses,
  models
- ``streaming`` Structured Streaming jobs over arriving orders, lines and
  reviews
"""

__version__ = "0.1.0"
