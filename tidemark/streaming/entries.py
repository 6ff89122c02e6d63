"""Customers who enter a segment while the visit stream runs.

Daily runs find members from the latest snapshot.  Between two runs, a visit in
the stream that shows interest makes a known customer a member at once.  Who has
entered is kept in the stream's own state, so that nobody enters twice, also after
a restart; the file sink writes each batch's entries once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.text import contains_keyword

ENTRY_SCHEMA = "segment string, customer_id bigint, entered_at timestamp"


def shown_interest(visits: DataFrame, keywords: Mapping[str, str], days: int = 30) -> DataFrame:
    """``segment, customer_id, arrived_at`` of visits whose URL has a segment's keyword.

    A visit counts if it is less than ``days`` days old when it arrives, and not
    later than that.  It may show interest in several segments.
    """
    age = F.expr(f"INTERVAL {days * 24} HOURS")
    recent = (F.col("visit_timestamp") > F.col("arrived_at") - age) & (F.col("visit_timestamp") <= F.col("arrived_at"))
    hits = F.array(*[F.when(contains_keyword("url", word), F.lit(segment)) for segment, word in keywords.items()])
    return visits.where(recent).select(F.explode(F.array_compact(hits)).alias("segment"), "customer_id", "arrived_at")


# Customers are dealt out to so many parts of a segment, each with a state of its own.
_SHARES = 1024


def _enter(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first arrival of each of a part's customers who have not entered yet."""
    first = pd.concat(part.groupby("customer_id", as_index=False)["arrived_at"].min() for part in parts)
    first = first.groupby("customer_id", as_index=False)["arrived_at"].min()
    entered = list(state.get[0]) if state.exists else []
    new = first[~first["customer_id"].isin(entered)]
    if len(new):
        state.update((entered + new["customer_id"].tolist(),))
        yield pd.DataFrame({"segment": key[0], "customer_id": new["customer_id"], "entered_at": new["arrived_at"]})


def segment_entries(visits: DataFrame, outside: DataFrame, keywords: Mapping[str, str], days: int = 30) -> DataFrame:
    """The stream of ``segment, customer_id, entered_at``, one row per entry.

    ``visits`` carry ``arrived_at`` and are read in the order they arrived;
    ``outside`` has ``segment, customer_id`` of the known customers who are not
    members yet.  The state grows with the entries, never with the visits.
    """
    new = shown_interest(visits, keywords, days).join(outside, ["segment", "customer_id"])
    dealt = new.withColumn("share", F.pmod(F.xxhash64("customer_id"), F.lit(_SHARES))).groupBy("segment", "share")
    return dealt.applyInPandasWithState(_enter, ENTRY_SCHEMA, "entered array<bigint>", "append", GroupStateTimeout.NoTimeout)
