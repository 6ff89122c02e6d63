"""Feature runs: compute groups for a spine, check them, then store them.

A run computes every selected group over the distinct keys of its spine,
unfilled, and checkpoints each group's frame once, so checks and writes read
the same rows without recomputing them.  All checks run
before any write; if one fails nothing is stored.  Stored groups are
upserted into their own date-partitioned histories (one per group, so a run
of one group never blanks another's columns), metadata is upserted on
``(entity, feature)`` and the run is merged into the entity's latest snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.assemble import assemble, fill_defaults
from tidemark.operators.history import merge_into_snapshot, read_history, upsert
from tidemark.operators.quality import run_checks
from tidemark.operators.spine import NO_TARGET, as_utc, dated_spine, is_utc_midnight, target_spine
from tidemark.plans.customer_features import CUSTOMER_GROUPS
from tidemark.plans.specs import Entity, FeatureGroup, RunParams, metadata_frame
from tidemark.session import checkpointed
from tidemark.sources.tables import TableStore


class FeatureRunError(RuntimeError):
    """A feature run stopped because a check failed; nothing was written."""


@dataclass
class RunResult:
    spine: DataFrame
    groups: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    metadata: DataFrame
    report: DataFrame
    passed: bool
    written: bool = False


def validate(params: RunParams) -> RunParams:
    """Reject parameters a run cannot use, before any work starts."""
    if not isinstance(params.target, str) or not params.target:
        raise ValueError("target must be a non-empty string")
    if params.target == NO_TARGET:
        if params.as_of is None:
            raise ValueError("a timestamp is required for the 'no target' spine")
        as_utc(params.as_of)
    if not isinstance(params.shift_days, int) or params.shift_days < 0:
        raise ValueError("shift_days must be a whole number of days, not negative")
    return params


def run_spine(inputs: Mapping[str, DataFrame], params: RunParams, entity_table: str = "bank_customers") -> DataFrame:
    return target_spine(
        inputs[entity_table], inputs.get("target_store"), params.target, params.as_of, params.shift_days
    )


def with_time_range(params: RunParams, spine: DataFrame) -> RunParams:
    """``params`` with the earliest and latest time of a named target's spine.

    Two values are read, so that events outside their windows are never scanned.
    """
    if params.target == NO_TARGET:
        return params
    ends = spine.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).selectExpr("unix_micros(a) AS a", "unix_micros(b) AS b").first()
    if ends.a is None:
        return params
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return replace(params, time_range=(epoch + timedelta(microseconds=ends.a), epoch + timedelta(microseconds=ends.b)))


def compute_groups(
    inputs: Mapping[str, DataFrame], spine: DataFrame, params: RunParams, groups: Sequence[FeatureGroup]
) -> dict[str, DataFrame]:
    """Unfilled frames, one row per distinct spine key, keyed by group name."""
    return {g.name: g.compute(inputs, spine, params) for g in groups}


def check_report(frames: Mapping[str, DataFrame], groups: Sequence[FeatureGroup]) -> DataFrame:
    """All declared checks of the groups: (group, check, column, value, passed)."""
    reports = [
        run_checks(frames[g.name], list(g.checks)).select(F.lit(g.table).alias("group"), "*")
        for g in groups
        if g.checks
    ]
    return reduce(DataFrame.unionByName, reports)


def table_frames(
    frames: Mapping[str, DataFrame], groups: Sequence[FeatureGroup], fill: bool = True
) -> dict[str, DataFrame]:
    """Groups sharing a table joined into one wide frame per table."""
    by_table: dict[str, list[DataFrame]] = {}
    for g in groups:
        df = fill_defaults(frames[g.name], g.defaults()) if fill else frames[g.name]
        by_table.setdefault(g.table, []).append(df)
    return {t: assemble(dfs, [g.entity.id_column, "timestamp"]) for t, dfs in by_table.items()}


def feature_metadata(spark: SparkSession, frames: Mapping[str, DataFrame], groups: Sequence[FeatureGroup]) -> DataFrame:
    dtypes = {c: t for df in frames.values() for c, t in df.dtypes}
    return metadata_frame(spark, list(groups), dtypes)


def dry_run(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    params: RunParams,
    groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS,
) -> RunResult:
    """Everything a run would compute, lazily, with nothing stored."""
    validate(params)
    spine = run_spine(inputs, params)
    frames = compute_groups(inputs, spine, params, groups)
    return RunResult(
        spine=spine,
        groups=frames,
        tables=table_frames(frames, groups),
        metadata=feature_metadata(spark, frames, groups),
        report=check_report(frames, groups),
        passed=False,
    )


def upsert_metadata(store: TableStore, entity: Entity, metadata: DataFrame) -> DataFrame:
    """Insert or replace metadata rows on (entity, feature)."""
    table = entity.metadata_table
    if not store.exists(table):
        return store.overwrite(metadata, table)
    existing = store.read(table)
    kept = existing.join(metadata.select("entity", "feature"), ["entity", "feature"], "left_anti")
    return store.replace(kept.unionByName(metadata), table)


def refresh_latest(store: TableStore, entity: Entity, groups: Sequence[FeatureGroup]) -> DataFrame:
    """Build the entity's latest snapshot anew from all its stored group histories."""
    histories = {
        g.name: read_history(store, entity.history_table(g.name))
        for g in groups
        if g.entity == entity and store.exists(entity.history_table(g.name))
    }
    return store.overwrite(merge_into_snapshot(None, histories, entity.id_column), entity.latest_table)


def update_latest(store: TableStore, entity: Entity, rows: Mapping[str, DataFrame], groups: Sequence[FeatureGroup]) -> DataFrame:
    """Bring the latest snapshot up to date with the ``rows`` a run has stored.

    Only where there is no snapshot yet, or its write was stopped, is it built from
    the histories of ``groups``.
    """
    if not store.has_rows(entity.latest_table):
        return refresh_latest(store, entity, groups)
    return store.replace(merge_into_snapshot(store.read(entity.latest_table), rows, entity.id_column), entity.latest_table)


def store_groups(
    store: TableStore, frames: Mapping[str, DataFrame], groups: Sequence[FeatureGroup]
) -> dict[str, DataFrame]:
    """Fill defaults and upsert each group into its own history."""
    out = {}
    for g in groups:
        rows = fill_defaults(frames[g.name], g.defaults())
        out[g.name] = upsert(store, g.entity.history_table(g.name), rows, (g.entity.id_column, "timestamp"))
    return out


def materialize(
    spark: SparkSession,
    store: TableStore,
    inputs: Mapping[str, DataFrame],
    params: RunParams,
    groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS,
    raise_on_failure: bool = False,
) -> RunResult:
    """Compute, check, and only if every check passes, store a run.

    The groups are computed once, into checkpoints outside the store, which
    Spark removes when nothing refers to them.  Runs for a named target hold
    labelled moments, so only runs without one refresh the latest snapshot.
    """
    validate(params)
    spine = run_spine(inputs, params)
    params = with_time_range(params, spine)
    frames = {name: checkpointed(df) for name, df in compute_groups(inputs, spine, params, groups).items()}
    report = check_report(frames, groups) if any(g.checks for g in groups) else None
    passed = report is None or report.where(~F.col("passed")).isEmpty()
    metadata = feature_metadata(spark, frames, groups)
    result = RunResult(spine, frames, table_frames(frames, groups), metadata, report, passed)
    if not passed:
        if raise_on_failure:
            raise FeatureRunError("feature checks failed; nothing was written")
        return result
    store_groups(store, frames, groups)
    for entity in {g.entity for g in groups}:
        upsert_metadata(store, entity, metadata.where(F.col("entity") == entity.name))
        if params.target == NO_TARGET:
            own = {g.name: fill_defaults(frames[g.name], g.defaults()) for g in groups if g.entity == entity}
            update_latest(store, entity, own, CUSTOMER_GROUPS if entity.name == "customer" else groups)
    result.written = True
    return result


def backfill(
    spark: SparkSession,
    store: TableStore,
    inputs: Mapping[str, DataFrame],
    dates: Sequence[datetime],
    groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS,
) -> dict[str, DataFrame]:
    """Store 'no target' runs for many as-of times in one pass.

    All dates form one spine, so each event table is scanned and combined
    into day buckets once, not once per date; the result is the same as
    one run per date, in any order.  Checks are not enforced here.
    """
    spine = dated_spine(inputs["bank_customers"], list(dates))
    params = RunParams(
        "backfill", midnight_times=all(is_utc_midnight(d) for d in dates), as_of_times=tuple(dates)
    )
    frames = {g.name: g.compute(inputs, spine, params) for g in groups}
    # No checks run here, so each group's frame is computed once, by its
    # upsert; staging it first would only add a write.
    return store_groups(store, frames, groups)


def read_feature_table(store: TableStore, entity: Entity, table: str, groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS) -> DataFrame:
    """A stored feature table: its groups' histories joined on (id, timestamp)."""
    parts = [
        read_history(store, entity.history_table(g.name))
        for g in groups
        if g.entity == entity and g.table == table and store.exists(entity.history_table(g.name))
    ]
    return assemble(parts, [entity.id_column, "timestamp"])


def freshness(store: TableStore, entity: Entity, ids: DataFrame, groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS) -> DataFrame:
    """``group, newest_timestamp, customers_missing`` for each group's stored history.

    The last is how many rows of ``ids`` have no stored row at the group's newest
    as-of time, whatever that row's features are.  A group with nothing stored has
    no newest time and lacks every id.
    """
    reports = []
    for group in groups:
        table = entity.history_table(group.name)
        stored = read_history(store, table).select(entity.id_column, "timestamp") if store.exists(table) else None
        newest = stored.agg(F.max("timestamp").alias("t")) if stored is not None else None
        at = newest.selectExpr("unix_micros(t) AS us").first().us if newest is not None else None
        lacking = ids
        if at is not None:
            current = stored.where(F.col("timestamp") == F.timestamp_micros(F.lit(at)))
            lacking = ids.join(current, entity.id_column, "left_anti")
        time = F.timestamp_micros(F.lit(at).cast("bigint")).alias("newest_timestamp")
        reports.append(lacking.agg(F.count("*").alias("n")).select(F.lit(group.name).alias("group"), time, F.col("n").alias("customers_missing")))
    return reduce(DataFrame.unionByName, reports)
