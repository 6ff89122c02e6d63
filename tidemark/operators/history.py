"""Feature history: keyed upserts into date-partitioned Parquet, and the
latest snapshot per entity.

History rows are keyed by ``(id, timestamp)`` and partitioned by the UTC
date of ``timestamp``.  An upsert reads only the partitions its rows touch,
drops the stored rows whose keys it brings again, adds its rows, stages the
result and overwrites just those partitions.  Rows of other dates are never
rewritten, a rerun of the same rows leaves the table as it was, and a rerun
after a write that stopped part-way repairs the touched partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed
from tidemark.sources.tables import PARTITION_CODEC, TableStore, finished_folders

PARTITION_COL = "as_of_date"


def with_partition(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add the UTC calendar date of ``ts_col`` as text, whatever the session zone."""
    days = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400 * 1_000_000)).cast("int")
    return df.withColumn(PARTITION_COL, F.date_from_unix_date(days).cast("string"))


def _columns_table(table: str) -> str:
    """Where an empty table keeps the columns of a history without files."""
    return f"{table}_columns"


def read_history(store: TableStore, table: str) -> DataFrame:
    """Stored rows of a history table, without the partition column.

    Dates stored before a feature existed have NULL for it.  A history whose runs
    had no rows so far is empty and has the columns of the first one.
    """
    if not store.has_rows(table):
        return store.read(_columns_table(table))
    return store.spark.read.option("mergeSchema", "true").parquet(store.path(table)).drop(PARTITION_COL)


def upsert(
    store: TableStore,
    table: str,
    rows: DataFrame,
    keys: tuple[str, ...] = ("customer_id", "timestamp"),
    ts_col: str = "timestamp",
) -> DataFrame:
    """Insert or replace rows by key; returns the history afterwards.

    The new rows are computed once, and only the stored dates they touch are
    read: their list is as short as the calendar, so it becomes a filter on
    partitions.
    """
    store.finish_replacing(table, [PARTITION_COL])
    if not store.has_rows(table):
        store.create_namespace(table)
        first = with_partition(rows, ts_col).write.mode("overwrite").option("compression", PARTITION_CODEC)
        first.partitionBy(PARTITION_COL).parquet(store.path(table))
        if not store.has_rows(table):
            store.overwrite(rows.limit(0), _columns_table(table))
        return read_history(store, table)
    new = checkpointed(with_partition(rows, ts_col))
    dates = [r[0] for r in new.select(PARTITION_COL).distinct().collect()]
    date = F.col(PARTITION_COL)
    touched = date.isin([d for d in dates if d is not None])
    if None in dates:
        touched = date.isNull() | F.coalesce(touched, F.lit(False))
    existing = store.spark.read.option("mergeSchema", "true").parquet(store.path(table)).where(touched)
    old = existing.withColumn(PARTITION_COL, date.cast("string")).alias("o")
    match = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])
    kept = old.join(new.select(*keys).alias("n"), match, "left_anti")
    store.overwrite_partitions(kept.unionByName(new, allowMissingColumns=True), table, [PARTITION_COL])
    return read_history(store, table)


def latest_per_id(history: DataFrame, id_col: str = "customer_id", ts_col: str = "timestamp") -> DataFrame:
    """Row with the greatest timestamp per id; later writes of older dates never win.

    ``max_by`` is a partial aggregate, so each task keeps one row per id
    before the shuffle, however many dates an id has.
    """
    cols = [c for c in history.columns if c != id_col]
    picked = (
        history.where(F.col(ts_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(ts_col)).alias("__row"))
    )
    return picked.select(id_col, *[F.col(f"__row.{c}").alias(c) for c in cols])


def latest_snapshot(
    groups: list[DataFrame], id_col: str = "customer_id", ts_col: str = "timestamp"
) -> DataFrame:
    """Newest values of every group per id, joined on the id.

    One row per id present in any group; ``timestamp`` is the greatest
    over the groups.
    """
    latest = [latest_per_id(g, id_col, ts_col) for g in groups]
    renamed = [g.withColumnRenamed(ts_col, f"__ts{i}") for i, g in enumerate(latest)]

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, id_col, "full")

    joined = reduce(join, renamed)
    ts_cols = [F.col(f"__ts{i}") for i in range(len(renamed))]
    ts = F.greatest(*ts_cols) if len(ts_cols) > 1 else ts_cols[0]
    features = [c for g in latest for c in g.columns if c not in (id_col, ts_col)]
    return joined.select(F.col(id_col), ts.alias(ts_col), *features)


def group_time(group: str) -> str:
    """The snapshot's column with the as-of time of a group's values."""
    return f"{group}_timestamp"


def merge_into_snapshot(
    snapshot: DataFrame | None, runs: Mapping[str, DataFrame], id_col: str = "customer_id", ts_col: str = "timestamp"
) -> DataFrame:
    """The latest snapshot after a run, from the one before it and the run's rows.

    ``runs`` has the rows that each group stored.  Per id and group the row with the
    greater as-of time wins, the new one if both are equal, so reruns correct values
    and older dates change nothing.  No history is read.  The result has a row per id, the
    greatest time over all groups, every group's own time, and all features.
    """
    if snapshot is None:
        snapshot = next(iter(runs.values())).select(id_col, ts_col).limit(0)
    for group, rows in runs.items():
        features = [c for c in rows.columns if c not in (id_col, ts_col)]
        time, kinds = group_time(group), dict(rows.dtypes)
        new = latest_per_id(rows, id_col, ts_col).alias("new")
        old = snapshot.alias("old")
        had = time in snapshot.columns
        newer = F.col(f"new.{ts_col}").isNotNull()
        if had:
            newer = newer & (F.col(f"old.{time}").isNull() | (F.col(f"new.{ts_col}") >= F.col(f"old.{time}")))

        def pick(new_name: str, old_name: str):
            before = F.col(f"old.{old_name}") if old_name in snapshot.columns else F.lit(None).cast(kinds[new_name])
            return F.when(newer, F.col(f"new.{new_name}")).otherwise(before).alias(old_name)

        others = [c for c in snapshot.columns if c not in (id_col, ts_col, time, *features)]
        snapshot = old.join(new, F.col(f"old.{id_col}") == F.col(f"new.{id_col}"), "full").select(
            F.coalesce(f"old.{id_col}", f"new.{id_col}").alias(id_col),
            F.greatest(f"old.{ts_col}", f"new.{ts_col}").alias(ts_col),
            *[F.col(f"old.{c}") for c in others],
            *[pick(f, f) for f in features],
            pick(ts_col, time),
        )
    return snapshot


@dataclass(frozen=True)
class DatedSnapshots:
    """Snapshots kept by the moment from which they are valid.

    A new one is a folder of its own, so readers of older ones are not disturbed.
    """

    store: TableStore
    table: str
    id_col: str = "customer_id"

    def publish(self, snapshot: DataFrame, moment: datetime) -> None:
        us = int((moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
        snapshot.write.mode("overwrite").parquet(f"{self.store.path(self.table)}/valid_us={us}")

    def moments(self) -> Sequence[int]:
        """Microseconds of the published snapshots, in order; one a run."""
        names = finished_folders(self.store.spark, self.store.path(self.table))
        return sorted(int(n.removeprefix("valid_us=")) for n in names)

    def join(self, rows: DataFrame, time_col: str, features: Sequence[str]) -> DataFrame:
        """``rows`` with ``snapshot_timestamp`` and ``features`` of the snapshot valid
        at ``time_col``, the first one for earlier times; unknown ids drop out."""
        moments = self.moments()
        if not moments:
            raise ValueError(f"no snapshot is published in {self.table}")
        known = F.array(*[F.lit(m).cast("bigint") for m in moments])
        valid = F.coalesce(F.array_max(F.filter(known, lambda m: m <= F.unix_micros(time_col))), F.lit(moments[0]).cast("bigint"))
        stored = self.store.spark.read.parquet(self.store.path(self.table))
        stored = stored.select(self.id_col, F.col("valid_us").cast("bigint").alias("valid_us"), *features)
        joined = rows.withColumn("valid_us", valid).join(stored, [self.id_col, "valid_us"])
        return joined.withColumn("snapshot_timestamp", F.timestamp_micros("valid_us")).drop("valid_us")
