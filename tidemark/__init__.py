"""tidemark: point-in-time customer features and audiences on Spark.

The library turns entity, event and label tables into point-in-time feature
histories, checks their quality, keeps a latest snapshot per entity, builds
training sets with as-of lookups, selects audience segments, exports them, and
scores live visit streams. Every step is an ordinary Spark DataFrame or SQL
plan, so Catalyst and adaptive execution pick the physical strategy.
"""

__version__ = "0.1.0"
