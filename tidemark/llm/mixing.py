"""Mixing sources to target sizes by repeating whole documents.

A source's target over its size is how often each of its documents should be
taken.  The whole part is taken for sure.  The rest is a probability, settled by
pivotal rounding: two documents with fractions are paired, and mass moves from
one to the other at random until one of them is 0 or 1.  Fractions keep their
sum, so a source comes out near its target, not only on average.

Documents are dealt to small groups by a hash and paired there, largest first,
so that mass moves between documents of like size.  Each group leaves at most
one fraction; these are grouped and paired again, level by level, until one is
left for each source.  Equal rows are counted first and dealt in lots, so that
many of them spread over many groups.  All draws follow from keys and the seed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import WORD
from tidemark.session import checkpointed

GROUP_ROWS = 2048
FAN_IN = 64
LOT = 64  # equal rows that are dealt together


def word_count(text: Column | str) -> Column:
    """Words of a text as ``bigint``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Splits ``total`` by weight, none above ``most`` times its size.

    What is above is shared again by weight among the others.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else total * weights[i] / weight
        if not full:
            break
        total -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def round_fractions(parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding in the given order; at most one fraction stays."""
    parts, held = parts.copy(), -1
    for at in range(len(parts)):
        if not 0 < parts[at] < 1:
            continue
        if held < 0:
            held = at
            continue
        a, b = parts[held], parts[at]
        both = a + b
        if both < 1:
            empty, full = (held, at) if draws[at] * both < b else (at, held)
            parts[empty], parts[full], held = 0.0, both, full
        else:
            whole, rest = (held, at) if draws[at] * (2 - both) < 1 - b else (at, held)
            parts[whole], parts[rest], held = 1.0, both - 1, rest
        if parts[held] < 1e-9 or parts[held] > 1 - 1e-9:
            parts[held], held = round(parts[held]), -1
    return parts


def mix(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``key, source, size, source_size, target, copies`` for ``rows(key, source, size)``.

    Sources in order of their names, null last, take the weights in turn.
    Together they get ``share`` of all sizes, and no source more than ``most``
    times its own.  Rows of size 0 are taken like the others of their source;
    repeated rows are drawn one by one.  The list of sources must fit the
    driver; no rows are gathered there.
    """
    rows = rows.select("key", "source", F.col("size").cast("long").alias("size"))
    rows = checkpointed(rows.groupBy("key", "source", "size").agg(F.count("*").alias("equal")))
    sources = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("equal")).alias("n"), F.sum("equal").alias("docs")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)
    plan = pd.DataFrame(
        {
            "name": pd.Series([r.source for r in sources], dtype=object),
            "number": pd.Series(range(len(sources)), dtype="int64"),
            "source_size": pd.Series(sizes, dtype="int64"),
            "target": pd.Series(targets, dtype="float64"),
            "groups": pd.Series([math.ceil(r.docs / GROUP_ROWS) for r in sources], dtype="int64"),
        }
    )
    plan = rows.sparkSession.createDataFrame(plan, "name string, number long, source_size long, target double, `groups` long")
    known = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = known.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("equal") - 1) / LOT))))
    known = known.withColumn("equal", F.least(F.lit(LOT).cast("long"), F.col("equal") - F.col("lot") * LOT))
    level = known.select("*", F.pmod(F.xxhash64("key", "size", "lot", F.lit(seed)), "groups").alias("grp"), F.floor(times).alias("whole"), (times - F.floor(times)).alias("part"))

    def settle(group: pa.Table) -> pa.Table:
        """Rounds a group's fractions, with a row for each of its equal rows."""
        group = group.sort_by([("size", "descending"), ("key", "ascending"), ("lot", "ascending")])
        group = group.take(np.repeat(np.arange(len(group)), group["equal"].to_numpy()))
        first = group.slice(0, 1).to_pylist()[0]
        draws = np.random.default_rng([seed, int(first["number"]), int(first["grp"]), int(first["level"])]).random(len(group))
        parts = round_fractions(group["part"].to_numpy(), draws)
        if first["last"]:
            parts = np.where((parts > 0) & (parts < 1), draws < parts, parts)
        for name, values in (("part", parts.astype(float)), ("equal", np.ones(len(group), np.int64))):
            group = group.set_column(group.schema.get_field_index(name), name, pa.array(values))
        return group

    depth = max(1, 1 + math.ceil(math.log(max([1, *(math.ceil(r.docs / GROUP_ROWS) for r in sources)]), FAN_IN)))
    done = None
    for step in range(depth):
        level = level.withColumns({"level": F.lit(step), "last": F.lit(step == depth - 1)})
        level = checkpointed(level.groupBy("number", "grp").applyInArrow(settle, level.schema))
        whole = (F.col("part") <= 0) | (F.col("part") >= 1)
        settled = level.where(whole)
        done = settled if done is None else done.union(settled)
        level = level.where(~whole).withColumn("grp", F.floor(F.col("grp") / FAN_IN))
    return done.select("key", "source", "size", "source_size", "target", (F.col("whole") + F.col("part").cast("long")).alias("copies"))
