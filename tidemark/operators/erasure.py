"""Erasure of ids from everything that is stored about them.

Only what holds an erased id is written again: of a partitioned table the
partitions concerned, of an export the files.  A second erasure of the same ids
finds none and writes nothing, and one that stopped part-way is simply repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpointed
from tidemark.sources.csv_export import read_export, write_export
from tidemark.sources.tables import TableStore


def _as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def _without(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of other ids, with the columns in their order, on which CSV files depend."""
    return rows.join(ids, id_col, "left_anti").select(rows.columns)


# So many ids to erase are sent to every task, a few MB; stored rows are then not shuffled.
SENT_IDS = 2_000_000


def _sent(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.limit(SENT_IDS + 1).count() <= SENT_IDS else ids


def erase_from_table(
    store: TableStore, table: str, ids: DataFrame, partition_by: Sequence[str] = (), id_col: str = "customer_id", schema: str | None = None
) -> int:
    """Erase the rows whose id is in ``ids``; returns how many partitions were rewritten.

    ``ids`` has the one column ``id_col``.  Rows without an id stay.  A table that
    isn't there or was never filled changes nothing; an unpartitioned one counts as
    one partition.  ``schema`` is for partition values that would be misread.
    """
    if not store.has_rows(table):
        return 0
    partition_by, ids = list(partition_by), _sent(ids)
    store.finish_replacing(table, partition_by)
    reader = store.spark.read.option("mergeSchema", "true")
    rows = _as_text((reader.schema(schema) if schema else reader).parquet(store.path(table)), partition_by)
    if not partition_by:
        if rows.join(ids, id_col, "left_semi").isEmpty():
            return 0
        store.replace(_without(rows, ids, id_col), table)
        return 1
    # As many as there are dates or export runs with such ids.
    marked = rows.select(*partition_by, id_col).join(ids.withColumn("__erased", F.lit(True)), id_col, "left")
    counts = marked.groupBy(partition_by).agg(F.count_if("__erased").alias("gone"), F.count_if(F.col("__erased").isNull()).alias("left"))
    touched = {tuple(r)[:-1]: r["left"] for r in counts.where("gone > 0").drop("gone").collect()}
    if not touched:
        return 0
    same = [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, values)]) for values in touched]
    kept = _without(rows.where(reduce(lambda a, b: a | b, same)), ids, id_col)
    if any(touched.values()):
        store.overwrite_partitions(kept, table, partition_by)
    # Partitions that have lost all their rows are not in ``kept`` and still stand.
    for values in (v for v, left in touched.items() if not left):
        store.empty_partition(table, dict(zip(partition_by, values)), kept.drop(*partition_by).schema)
    return len(touched)


def erase_from_export(spark: SparkSession, path: str, schema: str, ids: DataFrame, id_col: str = "customer_id") -> int:
    """Write a CSV export again without the ids, if it has any; returns how many rows went."""
    rows, ids = read_export(spark, path, schema), _sent(ids)
    gone = rows.join(ids, id_col, "left_semi").count()
    if gone:
        write_export(checkpointed(_without(rows, ids, id_col)), path)
    return gone
