"""Repair of stored visit counts after page views that arrived late.

A daily run counts the visits it knows.  Visits that arrive later, but happened
before its as-of time, leave its stored counts too low.  A repair finds the stored
rows that such visits touch, counts those rows anew from all visits, and upserts
the rows that changed.  It compares with what is stored and adds nothing up, so a
repeated repair changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import parse_window
from tidemark.operators.assemble import fill_defaults
from tidemark.operators.history import read_history, upsert
from tidemark.operators.spine import as_utc
from tidemark.plans.customer_features import CUSTOMER_GROUPS, VISIT_WINDOWS, WEB_VISITS_GROUP
from tidemark.plans.feature_runs import update_latest
from tidemark.plans.specs import RunParams
from tidemark.session import checkpointed
from tidemark.sources.tables import TableStore


def touched_keys(arrived: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """``customer_id, timestamp`` of the runs at ``dates`` that missed a visit of ``arrived``.

    A run missed a visit if it happened by the run's time, within the longest
    window, and its ``arrived_at`` is later.
    """
    longest = F.lit(max(map(parse_window, VISIT_WINDOWS)))
    moments = F.array(*[F.lit(as_utc(d)).cast("timestamp") for d in dates])
    visit = F.col("visit_timestamp")
    missed = F.filter(moments, lambda d: (visit <= d) & (visit > d - longest) & (F.col("arrived_at") > d))
    return arrived.select("customer_id", F.explode(missed).alias("timestamp")).distinct()


def repair_late_visits(store: TableStore, visits: DataFrame, arrived: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """Corrects the history and the latest snapshot; returns what changed.

    ``visits`` are all visits known now, ``arrived`` those of them that came with an
    ``arrived_at``, and ``dates`` the stored as-of times to repair.  The result has a
    row per customer, time and count: ``feature, stored_value, repaired_value``.
    Customers without a stored row at a time are left alone.
    """
    group = WEB_VISITS_GROUP
    table, key, names = group.entity.history_table(group.name), ["customer_id", "timestamp"], group.feature_names()
    moments = [F.lit(as_utc(d)).cast("timestamp") for d in dates]
    stored = read_history(store, table).where(F.col("timestamp").isin(moments))
    stale = checkpointed(stored.join(touched_keys(arrived, dates), key, "left_semi"))

    concerned = visits.join(stale.select("customer_id").distinct(), "customer_id", "left_semi")
    fresh = group.compute({"web_visits": concerned}, stale, RunParams("repair", as_of_times=tuple(dates)))
    counted = checkpointed(fill_defaults(fresh, group.defaults()))
    pair = lambda f: F.struct(F.lit(f).alias("feature"), F.col(f"s.{f}").alias("stored_value"), F.col(f"c.{f}").alias("repaired_value"))
    both = stale.alias("s").join(counted.alias("c"), key).select(*key, F.array(*map(pair, names)).alias("counts"))
    differs = lambda c: ~c["stored_value"].eqNullSafe(c["repaired_value"])
    changed = checkpointed(both.withColumn("changes", F.filter("counts", differs)).where(F.size("changes") > 0))

    recounted = stale.drop(*names).join(counted, key).select(stale.columns)
    upsert(store, table, recounted.join(changed, key, "left_semi"), tuple(key))
    # All recounted rows go into the snapshot, also those that an earlier repair
    # stored before it was stopped.
    update_latest(store, group.entity, {group.name: recounted}, CUSTOMER_GROUPS)
    return changed.select(*key, F.inline("changes"))
