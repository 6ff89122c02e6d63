"""Streams whose micro-batches are worked on as ordinary frames.

Each batch replaces its own part of the tables it writes, so a batch that is
repeated after a stop adds nothing twice.

* First visits.  A batch may hold many commits; lateness and first arrival are
  settled commit by commit all the same, so an archive or a backlog is read fast.
* Late visits.  The real-time trigger drops visits more than a day older than the
  newest one of all earlier commits.  They are kept here in a table of their own.
* Alerts with fresh features.  Daily runs publish dated snapshots while the stream
  runs; an alert carries the features that were valid when its visit arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.models.scoring import SCORE_COLUMN, UniformInterestScorer
from tidemark.operators.history import DatedSnapshots
from tidemark.streaming.visits import MORTGAGE_KEYWORD, first_visit_per_window, score_and_filter, start_with_settings


@dataclass(frozen=True)
class BatchTable:
    """Rows stored by the number of the batch that brought them."""

    spark: SparkSession
    path: str

    def store(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, schema: T.StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_batch(self, schema: T.StructType | str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch_id={batch_id}")


def start_batches(stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hands every micro-batch to ``work`` until all that has landed is read."""
    writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_settings(stream.sparkSession, writer.start)


NEWEST = "newest_visit_timestamp"


def with_newest_before(visits: DataFrame, before_us: int | None) -> DataFrame:
    """Adds the newest visit time of all commits before each row's own.

    ``before_us`` is that of the commits before these, in microseconds.  Commits are
    put in order within their hour, and only hours by one task.
    """
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    commits = visits.groupBy("arrived_at", hour).agg(F.max("visit_timestamp").alias("own"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    hours = visits.groupBy(hour).agg(F.max("visit_timestamp").alias("own"))
    hours = hours.select("hour", F.max("own").over(earlier(Window.orderBy("hour"))).alias("past"))
    in_hour = F.max("own").over(earlier(Window.partitionBy("hour").orderBy("arrived_at")))
    before = F.timestamp_micros(F.lit(before_us).cast("bigint"))
    commits = commits.select("arrived_at", "hour", in_hour.alias("own")).join(F.broadcast(hours), "hour")
    newest = commits.select("arrived_at", F.greatest("own", "past", before).alias(NEWEST))
    return visits.join(newest, "arrived_at").select(*visits.columns, NEWEST)


def is_late(lateness: timedelta) -> Column:
    """Whether a visit is ``lateness`` or more older than the newest one known before its commit."""
    return F.coalesce(F.col("visit_timestamp") <= F.col(NEWEST) - F.lit(lateness), F.lit(False))


def newest_of(visits: DataFrame, before_us: int | None) -> DataFrame:
    """One row: the newest visit time so far, in microseconds."""
    return visits.agg(F.greatest(F.unix_micros(F.max("visit_timestamp")), F.lit(before_us).cast("bigint")).alias("us"))


def start_first_visits(
    visits: DataFrame,
    work: Callable[[DataFrame, int], None],
    checkpoint: str,
    keep: Column | None = None,
    lateness: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Hands ``work`` the visits among which each customer's first ones of a day are found.

    ``visits`` carry ``arrived_at``.  Late visits are left out, as are those that fail
    ``keep`` and those of a customer and day that an earlier batch had visits of.
    :func:`first_visit_per_window` picks the first of the rest, which is the one that it
    keeps when commits are read one at a time.

    The newest visit time and the customers of days still open are stored beside the
    checkpoint's own files.  A day closes when all further visits of it are late, so
    this memory is bounded.  The last two batches have a copy each, as the last one
    may be repeated after a stop.
    """
    memory = f"{checkpoint}/first_visits"
    newest, taken = BatchTable(visits.sparkSession, f"{memory}/newest"), BatchTable(visits.sparkSession, f"{memory}/taken")
    key = ["customer_id", "day"]

    def step(batch: DataFrame, batch_id: int) -> None:
        slot, last = batch_id % 2, (batch_id - 1) % 2
        before = newest.read_batch("us bigint", last).first().us if batch_id else None
        batch = batch.persist()
        in_time = with_newest_before(batch, before).where(~is_late(lateness) & (F.lit(True) if keep is None else keep))
        fresh = in_time.select(*batch.columns, F.window("visit_timestamp", "24 hours").start.alias("day"))
        known = taken.read_batch("customer_id bigint, day timestamp", last) if batch_id else None
        fresh = (fresh.join(known, key, "left_anti") if batch_id else fresh).persist()
        try:
            work(fresh.select(batch.columns), batch_id)
            so_far = newest_of(batch, before).first().us
            keys = fresh.select(key).distinct()
            closed = F.col("day") + F.expr("INTERVAL 24 HOURS") <= F.timestamp_micros(F.lit(so_far).cast("bigint")) - F.lit(lateness)
            taken.store((keys.union(known) if batch_id else keys).where(~F.coalesce(closed, F.lit(False))), slot)
            newest.store(newest_of(batch, before), slot)
        finally:
            fresh.unpersist()
            batch.unpersist()

    return start_batches(visits, step, checkpoint)


@dataclass(frozen=True)
class LateVisits:
    """Parts a stream of visits with ``arrived_at`` into late ones and others.

    A visit is late if it is ``lateness`` or more older than the newest visit of all
    earlier commits; the first commit has none, and a visit without a time is not
    late.  The newest time is stored with each batch and carried on after a stop.
    """

    late: BatchTable
    in_time: BatchTable
    newest: BatchTable
    lateness: timedelta = timedelta(hours=24)

    @staticmethod
    def under(spark: SparkSession, root: str) -> LateVisits:
        return LateVisits(*(BatchTable(spark, f"{root}/{name}") for name in ("late_visits", "visits_in_time", "newest_visit")))

    def split(self, visits: DataFrame, batch_id: int) -> None:
        before = self.newest.read_batch("us bigint", batch_id - 1).first().us if batch_id else None
        visits = visits.persist()
        try:
            known = with_newest_before(visits, before)
            late = is_late(self.lateness)
            self.late.store(known.where(late), batch_id)
            self.in_time.store(known.where(~late).drop(NEWEST), batch_id)
            self.newest.store(newest_of(visits, before), batch_id)
        finally:
            visits.unpersist()

    def start(self, visits: DataFrame, checkpoint: str) -> StreamingQuery:
        return start_batches(visits, self.split, checkpoint)


def start_fresh_alerts(
    visits: DataFrame,
    snapshots: DatedSnapshots,
    features: Sequence[str],
    sink: BatchTable,
    checkpoint: str,
    model: Transformer | None = None,
) -> StreamingQuery:
    """Alerts of the first mortgage-page visit per customer and day, with ``features``.

    ``visits`` carry ``arrived_at``.  Snapshots may be published while the query
    runs: every batch looks up those that exist by then.  Which one an alert gets
    follows from its arrival alone, so a repeated batch gives the same alerts.
    """
    keep = F.col("url").contains(MORTGAGE_KEYWORD)

    def alert(fresh: DataFrame, batch_id: int) -> None:
        kept = first_visit_per_window(fresh, carry=["arrived_at"])
        scored = score_and_filter(snapshots.join(kept, "arrived_at", features), model or UniformInterestScorer())
        columns = ["customer_id", "window_start", "visit_timestamp", "url", "arrived_at", "snapshot_timestamp", *features, SCORE_COLUMN]
        sink.store(scored.select(columns), batch_id)

    return start_first_visits(visits, alert, checkpoint, keep)
