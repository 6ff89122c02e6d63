"""Audience segments: selection, stacking, display names, enrichment, sizing.

Segments are evaluated against entity snapshots (one row per id).  Stacking
tags each segment's members with its key; a member of two segments appears
twice.  Display names come from the export's configuration, whose size is
the number of configured segments, so it is broadcast: members are never
shuffled to attach a name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import publish_view


def filter_segment(snapshot: DataFrame, predicate: Column | str, id_cols: list[str]) -> DataFrame:
    """Ids of snapshot rows satisfying ``predicate``; NULL never qualifies."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return snapshot.where(F.coalesce(cond, F.lit(False))).select(*id_cols)


def sql_segment(spark: SparkSession, sql_text: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """A segment written as SQL text against named snapshot views."""
    for name, df in views.items():
        publish_view(df, name)
    return spark.sql(sql_text)


def stack_segments(segments: Mapping[str, DataFrame]) -> DataFrame:
    """Members of every segment tagged with the segment key, duplicates kept."""
    tagged = [df.select(F.lit(key).alias("segment"), *df.columns) for key, df in segments.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


_NAMES_SCHEMA = T.StructType([T.StructField("segment", T.StringType()), T.StructField("name", T.StringType())])


def attach_display_names(spark: SparkSession, members: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """``name`` first, then the member columns, for every member row.

    Members of a segment absent from ``names`` get a NULL name.  A named
    segment without members gives one row with NULL member columns.  This
    is a full outer match on ``segment`` done as a broadcast left join plus
    the few configured segments no member row mentions.
    """
    table = spark.createDataFrame(list(names.items()), _NAMES_SCHEMA)
    named = members.join(F.broadcast(table), "segment", "left").select("name", *members.columns)
    present = members.groupBy("segment").agg(F.lit(1).alias("__present"))
    empty = table.join(present, "segment", "left_anti")
    fill = [
        F.col("segment") if c == "segment" else F.lit(None).cast(members.schema[c].dataType).alias(c)
        for c in members.columns
    ]
    return named.unionByName(empty.select("name", *fill))


def enrich(
    members: DataFrame, attributes: Mapping[str, tuple[DataFrame, str, tuple[str, ...]]]
) -> DataFrame:
    """Add attributes from each entity's snapshot, matched on that entity's id.

    ``attributes`` maps an entity to (snapshot, id column, attribute names).
    Left joins: a member is never lost, and an id without a match gets NULL.
    Snapshots hold one row per id, so no member row is repeated.
    """
    out = members
    for entity, (snapshot, id_col, attrs) in attributes.items():
        if id_col not in members.columns:
            raise ValueError(f"members have no {id_col} column for {entity} attributes")
        out = out.join(snapshot.select(id_col, *attrs), id_col, "left")
    order = members.columns + [a for _, (_, _, attrs) in attributes.items() for a in attrs]
    return out.select(*order)


def segment_sizes(
    members: DataFrame, segments: list[str], id_col: str = "customer_id", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct ids per configured segment (HyperLogLog++).

    Sketches merge map-side, so sizing never shuffles member rows; a
    segment without members reports 0.
    """
    est = members.groupBy("segment").agg(F.approx_count_distinct(id_col, rsd).alias("__n"))
    keys = members.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    return keys.join(est, "segment", "left").select(
        "segment", F.coalesce(F.col("__n"), F.lit(0)).cast("double").alias("estimated_customers")
    )


def membership_changes(stored: DataFrame, before: str, after: str) -> DataFrame:
    """Customers who are members in only one of two stored export runs.

    ``change`` is ``entered`` for members of ``after`` alone and ``left`` for
    those of ``before`` alone.  Several rows of a customer are one membership.
    """
    runs = stored.where(F.col("run_id").isin(before, after) & F.col("customer_id").isNotNull())
    seen = runs.groupBy("use_case", "export_name", "segment", "customer_id").agg(
        F.bool_or(F.col("run_id") == before).alias("was"), F.bool_or(F.col("run_id") == after).alias("now")
    )
    change = F.when(F.col("now"), "entered").otherwise("left").alias("change")
    return seen.where("was != now").select("export_name", "segment", "customer_id", change)


def target_conversion(
    history: DataFrame, targets: DataFrame, members: Mapping[str, Column], dates: Sequence[datetime], within_days: int
) -> DataFrame:
    """How many customers reach each target soon after each date, by segment.

    ``history`` has a row per customer and date, and ``members`` a condition on
    it for each segment.  A target counts once for a customer if it comes later
    than the date and at most ``within_days`` after it.  The kinds of targets
    are few, so their list is taken to the driver.
    """
    kinds = [r[0] for r in targets.select("target").distinct().collect()]
    moments = F.array(*[F.lit(d).cast("timestamp") for d in dates])
    gap = F.expr(f"INTERVAL {within_days * 24} HOURS")
    soon = F.filter(moments, lambda d: (d < F.col("timestamp")) & (F.col("timestamp") <= d + gap))
    reached = targets.select("customer_id", "target", F.explode(soon).alias("timestamp"))
    reached = reached.groupBy("customer_id", "timestamp").agg(F.collect_set("target").alias("reached"))

    flags = F.array(*[F.struct(F.lit(k).alias("segment"), F.coalesce(c, F.lit(False)).alias("member")) for k, c in members.items()])
    rows = history.select("customer_id", "timestamp", flags.alias("flags")).join(reached, ["customer_id", "timestamp"], "left")
    each = rows.select("timestamp", F.inline("flags"), "reached")
    got = [F.coalesce(F.array_contains("reached", k), F.lit(False)) for k in kinds]
    counts = each.groupBy("timestamp", "segment").agg(
        F.count_if("member").alias("members"),
        F.count_if(~F.col("member")).alias("others"),
        *[F.count_if(F.col("member") & g).alias(f"m{i}") for i, g in enumerate(got)],
        *[F.count_if(~F.col("member") & g).alias(f"o{i}") for i, g in enumerate(got)],
    )
    by_target = F.array(
        *[
            F.struct(F.lit(k).alias("target"), F.col(f"m{i}").alias("members_reached"), F.col(f"o{i}").alias("others_reached"))
            for i, k in enumerate(kinds)
        ]
    )
    if not kinds:
        by_target = F.array().cast("array<struct<target string, members_reached bigint, others_reached bigint>>")
    out = counts.select("timestamp", "segment", "members", "others", F.inline(by_target))
    return out.select("timestamp", "segment", "target", "members", "members_reached", "others", "others_reached")
