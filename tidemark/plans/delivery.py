"""Delivery of an audience from the executors to a service that takes requests.

The payload is first stored in batches, each under a key that only follows from
the run and its rows.  Executors then send batch by batch.  A request that fails
is sent again under the same key, as is everything of a task that was lost, so a
service that keeps each key once never has a member twice, and none is missing.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import TableStore

MOST_ROWS = 1000

# send(batch_key, rows) raises if the service did not confirm the request.
Send = Callable[[str, list[dict]], None]


def with_batch_keys(payload: DataFrame, run_id: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """``payload`` with ``batch_key``, which at most ``most_rows`` rows share.

    Rows are dealt by a hash to groups half as large on average; a group that is
    too large all the same is cut.  Equal payloads get equal keys.
    """
    groups = max(1, math.ceil(2 * payload.count() / most_rows))
    dealt = payload.withColumn("__group", F.pmod(F.xxhash64(*payload.columns), F.lit(groups)))
    place = F.row_number().over(Window.partitionBy("__group").orderBy(*payload.columns)) - 1
    part = F.floor(place / most_rows).cast("string")
    return dealt.withColumn("batch_key", F.concat_ws("-", F.lit(run_id), F.col("__group").cast("string"), part)).drop("__group")


@dataclass(frozen=True)
class Sender:
    """Sends the batches of a partition, each until it is confirmed."""

    send: Send
    attempts: int = 5
    pause: float = 0.1

    def __call__(self, rows: Iterator[Row]) -> None:
        for key, batch in groupby(rows, key=lambda row: row.batch_key):
            members = [{k: v for k, v in row.asDict().items() if k != "batch_key"} for row in batch]
            for attempt in range(1, self.attempts + 1):
                try:
                    self.send(key, members)
                    break
                except Exception:
                    # After the last attempt Spark repeats the task, from its first batch on.
                    if attempt == self.attempts:
                        raise
                    time.sleep(self.pause * attempt)


def deliver(store: TableStore, payload: DataFrame, run_id: str, name: str, send: Send, attempts: int = 5) -> DataFrame:
    """Deliver a run's payload; returns what was sent, with its batch keys.

    A run that is delivered again sends the stored rows of its first delivery.
    """
    table = f"deliveries.{name}_{run_id}"
    if not store.finished(table):
        store.overwrite(with_batch_keys(payload, run_id), table)
    stored = store.read(table)
    stored.repartition("batch_key").sortWithinPartitions("batch_key").foreachPartition(Sender(send, attempts))
    return stored
