"""The real-time mortgage trigger as a Structured Streaming query.

Each visit is labelled with its 24-hour tumbling window (aligned to UTC
midnight).  A 24-hour watermark drops visits more than a day older than the
newest visit seen in earlier micro-batches, and
``dropDuplicatesWithinWatermark`` keeps the first arriving visit per customer
and window.  Because the lateness is at least the window length, a key's
state can expire only once no later visit of that window can still be on
time, so the dedup is exact while its state stays bounded.  Kept visits are
joined to the customer snapshot (stream-static, inner), scored, and filtered
to mortgage pages with a high score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.models.scoring import SCORE_COLUMN, UniformInterestScorer

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("visit_timestamp", T.TimestampType()),
        T.StructField("url", T.StringType()),
    ]
)
# When a commit reached the landing table, for streams whose rows carry it.
ARRIVED = "arrived_at"
ARRIVING_VISIT_SCHEMA = T.StructType([*VISIT_SCHEMA, T.StructField(ARRIVED, T.TimestampType())])

# Keyword of the trigger's product pages (mortgages) and the score threshold.
MORTGAGE_KEYWORD = "hypoteky"
SCORE_THRESHOLD = 0.8


def visit_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = VISIT_SCHEMA,
    start: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Follow a landing folder.

    A micro-batch takes all files that have landed, or at most
    ``files_per_batch``; 1 replays an archive commit by commit.

    With ``start``, files landed at or before that moment are never read,
    also after a restart, because the filter is part of the query and the
    moment is a fixed argument, not the time the query was started.  Of a file
    whose rows carry ``arrived_at``, only those that arrived later are taken.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    if start is not None:
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(start))
        if ARRIVED in schema.fieldNames():
            df = df.where(F.col(ARRIVED) > F.lit(start))
    return df.select(*schema.fieldNames())


def first_visit_per_window(
    visits: DataFrame,
    id_col: str = "customer_id",
    time_col: str = "visit_timestamp",
    window: str = "24 hours",
    lateness: str = "24 hours",
    keep: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """First arriving on-time visit per id and tumbling window.

    ``keep`` filters visits after the watermark and before the dedup, so a
    matching visit is not hidden by an earlier non-matching one while the
    watermark still follows every visit.  ``carry`` names further columns of the
    kept visit that stay, such as the time it arrived.

    An ordinary frame is taken as visits in time with ``arrived_at``, as
    :func:`tidemark.streaming.batches.start_first_visits` gives them.
    """
    if not visits.isStreaming:
        return _first_arrivals(visits if keep is None else visits.where(keep), id_col, time_col, window, carry)
    labelled = visits.select(id_col, time_col, "url", *carry, F.window(time_col, window).alias("window"))
    watermarked = labelled.withWatermark(time_col, lateness)
    if keep is not None:
        # Reading the event time keeps the filter above the watermark, which
        # would otherwise follow only the visits that pass.
        watermarked = watermarked.where(F.when(keep, F.col(time_col)).isNotNull())
    kept = watermarked.dropDuplicatesWithinWatermark([id_col, "window"])
    return kept.select(
        id_col,
        time_col,
        "url",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *carry,
    )


def _first_arrivals(visits: DataFrame, id_col: str, time_col: str, window: str, carry: Sequence[str]) -> DataFrame:
    """The visit that arrived first per id and window; within a commit the oldest one."""
    columns = list(dict.fromkeys([ARRIVED, time_col, "url", *carry]))
    labelled = visits.select(id_col, F.struct(*columns).alias("visit"), F.window(time_col, window).alias("window"))
    first = labelled.groupBy(id_col, "window").agg(F.min("visit").alias("visit"))
    ends = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return first.select(id_col, f"visit.{time_col}", "visit.url", *ends, *[f"visit.{c}" for c in carry])


def join_snapshot(kept: DataFrame, snapshot: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Add the customer's snapshot columns; visits of unknown customers drop out."""
    return kept.join(snapshot, id_col, "inner")


def score_and_filter(
    enriched: DataFrame,
    model: Transformer | None = None,
    keyword: str = MORTGAGE_KEYWORD,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Scored rows whose URL contains ``keyword`` (case-sensitive) and score >= threshold."""
    scored = (model or UniformInterestScorer()).transform(enriched)
    return scored.where(F.col("url").contains(keyword) & (F.col(SCORE_COLUMN) >= F.lit(threshold)))


# With one stateful operator the watermark needs no extra batch to take hold,
# and batches without data would only clean up state.
STREAM_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

ALERT_COLUMNS = ["customer_id", "visit_timestamp", "url", "window_start", "window_end", SCORE_COLUMN]


def mortgage_alerts(
    visits: DataFrame,
    snapshot: DataFrame,
    model: Transformer | None = None,
    keyword_first: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """At most one alert per customer and day (streaming or batch input)."""
    keep = F.col("url").contains(MORTGAGE_KEYWORD) if keyword_first else None
    kept = first_visit_per_window(visits, keep=keep, carry=carry)
    alerts = score_and_filter(join_snapshot(kept, snapshot if model else snapshot.select("customer_id")), model)
    return alerts.select(*ALERT_COLUMNS, *carry)


def with_delay(alerts: DataFrame) -> DataFrame:
    """Alerts with ``delay_seconds`` from the visit to the commit that brought it."""
    late_by = F.unix_micros("arrived_at") - F.unix_micros("visit_timestamp")
    return alerts.withColumn("delay_seconds", late_by / F.lit(1_000_000.0))


def start_sink(
    stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append the stream to Parquet files, with progress kept in ``checkpoint``.

    The file sink commits each micro-batch exactly once, so a restart from
    the checkpoint neither loses nor repeats rows.  A visit is late by the
    newest visit of all earlier batches, the one just before included.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_settings(stream.sparkSession, lambda: writer.start(sink_path))


def start_with_settings(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Starts a query under :data:`STREAM_SETTINGS`, which it then keeps."""
    before = {key: spark.conf.get(key) for key in STREAM_SETTINGS}
    try:
        for key, value in STREAM_SETTINGS.items():
            spark.conf.set(key, value)
        return start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
