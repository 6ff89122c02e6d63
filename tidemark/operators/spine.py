"""Target spines: the (id, target, timestamp) rows that features are computed for."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_TARGET = "no target"


def as_utc(moment: datetime | str) -> datetime:
    """Parse ``YYYY-MM-DD`` or ISO text, or take a datetime; naive means UTC."""
    if isinstance(moment, str):
        text = moment.strip()
        if not text:
            raise ValueError("an as-of timestamp is required")
        moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def is_utc_midnight(moment: datetime) -> bool:
    m = as_utc(moment)
    return (m.hour, m.minute, m.second, m.microsecond) == (0, 0, 0, 0)


def spine_time(as_of: datetime | str, shift_days: int = 0) -> datetime:
    """The as-of time moved back by whole days, counted in UTC."""
    if not isinstance(shift_days, int) or isinstance(shift_days, bool):
        raise TypeError("shift_days must be a whole number of days")
    return as_utc(as_of) - timedelta(days=shift_days)


def target_spine(
    ids: DataFrame,
    targets: DataFrame | None,
    target: str,
    as_of: datetime | str | None = None,
    shift_days: int = 0,
    id_col: str = "customer_id",
) -> DataFrame:
    """Build the spine for one target.

    For ``"no target"`` every row of ``ids`` becomes ``(id, "no target",
    as_of - shift_days)``; ``as_of`` is required.  For any other label the
    spine is that label's rows of ``targets`` with their own timestamps,
    matched exactly (case and spaces count); ``as_of`` and the shift are
    ignored.  Repeated rows stay, so callers decide about duplicates.
    """
    if not isinstance(target, str):
        raise TypeError("target must be a string")
    if target == NO_TARGET:
        if as_of is None:
            raise ValueError("as_of is required for the 'no target' spine")
        moment = spine_time(as_of, shift_days)
        return ids.select(
            F.col(id_col),
            F.lit(NO_TARGET).alias("target"),
            F.lit(moment).cast("timestamp").alias("timestamp"),
        )
    if targets is None:
        raise ValueError("a targets table is required for a named target")
    return targets.where(F.col("target") == F.lit(target)).select(
        F.col(id_col), F.col("target"), F.col("timestamp")
    )


def dated_spine(
    ids: DataFrame, as_of_times: list[datetime | str], id_col: str = "customer_id"
) -> DataFrame:
    """The 'no target' spine at several as-of times, from one scan of ``ids``.

    Each id row is repeated once per time by exploding the (short) list of
    times, so a backfill reads the id table once, not once per date.
    """
    times = F.array(*[F.lit(as_utc(t)).cast("timestamp") for t in as_of_times])
    return ids.select(F.col(id_col), F.lit(NO_TARGET).alias("target"), F.explode(times).alias("timestamp"))


def spine_keys(spine: DataFrame, id_col: str = "customer_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct (id, timestamp) keys, so a repeated spine row never doubles a feature."""
    return spine.select(id_col, ts_col).dropDuplicates([id_col, ts_col])


# Spine rows that one task aggregates and sorts in memory.
ROWS_PER_TASK = 1_500_000


def id_partitions(spine: DataFrame) -> int:
    """How many parts a spine is dealt out to by id, so that a task's memory stays bounded."""
    return max(spine.sparkSession.sparkContext.defaultParallelism, -(-spine.count() // ROWS_PER_TASK))
