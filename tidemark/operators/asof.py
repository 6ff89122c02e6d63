"""Backward as-of lookup of features from a keyed history.

Per spine row the features come from the history row of the same id with
the greatest timestamp at or before the spine row's time (inclusive, no
tolerance).  Spine rows are never dropped or merged: repeats stay, and a row
without a match, or with a NULL time, gets NULL features.

Instead of a range join (spine rows x history rows per id), both sides are
stacked per id and ordered by time, history before spine on ties; each spine
row then carries forward the last history *struct*.  Carrying the struct,
not single columns, keeps a NULL stored value NULL instead of letting an
older value leak through.  Each id's partition holds its history dates and
its spine rows only, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    spine: DataFrame,
    history: DataFrame,
    features: list[str],
    id_col: str = "customer_id",
    ts_col: str = "timestamp",
    history_ts_col: str = "timestamp",
) -> DataFrame:
    """Spine columns followed by the looked-up ``features``."""
    spine_cols = spine.columns
    # Only history of the spine's ids up to its last moment can match, so the
    # rest is left out before anything is shuffled by time.
    last = spine.agg(F.max(ts_col)).first()[0]
    history = history.where(F.col(history_ts_col) <= F.lit(last)).join(
        spine.select(F.col(id_col).alias("__wanted")).distinct(), F.col(id_col) == F.col("__wanted"), "left_semi"
    )
    hist = history.select(
        F.col(id_col).alias("__id"),
        F.col(history_ts_col).alias("__t"),
        F.lit(0).alias("__side"),
        F.struct(*[F.col(f) for f in features]).alias("__f"),
        F.lit(None).cast(spine.select(F.struct(*spine_cols).alias("s")).schema["s"].dataType).alias("__s"),
    )
    side = spine.select(
        F.col(id_col).alias("__id"),
        F.col(ts_col).alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast(hist.schema["__f"].dataType).alias("__f"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("__s"),
    )
    w = (
        Window.partitionBy("__id")
        .orderBy(F.col("__t").asc_nulls_first(), F.col("__side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = hist.unionByName(side).withColumn("__m", F.last("__f", ignorenulls=True).over(w))
    out = carried.where(F.col("__side") == 1)
    found = F.when(F.col("__t").isNotNull(), F.col("__m"))
    return out.select(
        *[F.col(f"__s.{c}").alias(c) for c in spine_cols],
        *[found.getField(f).alias(f) for f in features],
    )
