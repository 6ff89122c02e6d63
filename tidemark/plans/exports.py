"""Exports: configured segment sets delivered to a destination, with a store
of members and a log of runs.

An :class:`ExportSpec` names its segments (key -> display name) and its
destination.  A :class:`Destination` has a ``type`` choosing the exporter,
the attributes to add per entity, and an optional field mapping.  Exporters
are plain functions registered by type; users add their own with
:func:`register_exporter`.  Everything is written by Spark on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import md5_hex
from tidemark.operators.segments import attach_display_names, enrich, stack_segments
from tidemark.sources.csv_export import read_export, write_export
from tidemark.sources.tables import TableStore


@dataclass(frozen=True)
class Destination:
    name: str
    type: str
    attributes: tuple[tuple[str, tuple[str, ...]], ...]
    path: str | None = None
    mapping: tuple[tuple[str, str], ...] = ()

    def attribute_names(self) -> list[str]:
        return [a for _, attrs in self.attributes for a in attrs]


@dataclass(frozen=True)
class ExportSpec:
    use_case: str
    name: str
    destination: str
    segments: tuple[tuple[str, str], ...]

    @property
    def segment_names(self) -> dict[str, str]:
        return dict(self.segments)


@dataclass(frozen=True)
class EntitySnapshot:
    """An entity's latest snapshot and its id column."""

    frame: DataFrame
    id_column: str


@dataclass
class ExportContext:
    spark: SparkSession
    store: TableStore
    output_root: str
    run_id: str
    extra: dict = field(default_factory=dict)


Exporter = Callable[[ExportSpec, DataFrame, Destination, ExportContext], DataFrame]
_EXPORTERS: dict[str, Exporter] = {}


def register_exporter(type_name: str, exporter: Exporter) -> None:
    """Make ``exporter`` deliver exports whose destination has ``type_name``."""
    _EXPORTERS[type_name] = exporter


def exporter_for(destination: Destination) -> Exporter:
    try:
        return _EXPORTERS[destination.type]
    except KeyError:
        raise KeyError(f"no exporter registered for destination type {destination.type!r}") from None


def export_id(name: str) -> str:
    """Hex MD5 of the export name, as computed in Python for the driver's log."""
    import hashlib

    return hashlib.md5(name.encode("utf-8")).hexdigest()


def resolve(entry: str, exports: Mapping[str, ExportSpec]) -> ExportSpec:
    """Find an export from ``"<use case>: <export>"``."""
    use_case, sep, name = entry.partition(":")
    if not sep:
        raise ValueError("expected '<use case>: <export>'")
    spec = exports.get(name.strip())
    if spec is None or spec.use_case != use_case.strip():
        raise KeyError(f"unknown export {entry!r}")
    return spec


def export_members(
    spec: ExportSpec,
    segments: Mapping[str, DataFrame],
    destination: Destination,
    snapshots: Mapping[str, EntitySnapshot],
) -> DataFrame:
    """Stacked members of the export's segments with the destination's attributes."""
    stacked = stack_segments({k: segments[k] for k, _ in spec.segments})
    attrs = {
        entity: (snapshots[entity].frame, snapshots[entity].id_column, names)
        for entity, names in destination.attributes
    }
    return enrich(stacked, attrs)


def csv_path(ctx: ExportContext, destination: Destination, spec: ExportSpec) -> str:
    return f"{ctx.output_root}/{destination.path or 'exports'}/{spec.name}.csv"


def csv_exporter(spec: ExportSpec, members: DataFrame, destination: Destination, ctx: ExportContext) -> DataFrame:
    """Named members written as a CSV file set at ``<root>/<path>/<export>.csv``."""
    named = attach_display_names(ctx.spark, members, spec.segment_names)
    path = csv_path(ctx, destination, spec)
    write_export(named, path)
    return read_export(ctx.spark, path, named.schema)


def audience_payload(spec: ExportSpec, members: DataFrame, destination: Destination) -> DataFrame:
    """Mapped attribute fields, other attributes, members, export title and id."""
    mapping = dict(destination.mapping)
    by_source = {src: dst for dst, src in mapping.items()}
    attrs = destination.attribute_names()
    mapped = [F.col(a).alias(by_source[a]) for a in attrs if a in by_source]
    rest = [F.col(a) for a in attrs if a not in by_source]
    member_cols = [c for c in members.columns if c not in attrs]
    return members.select(
        *mapped,
        *rest,
        *member_cols,
        F.lit(spec.name).alias("export_title"),
        md5_hex(F.lit(spec.name)).alias("export_id"),
    )


def payload_exporter(spec: ExportSpec, members: DataFrame, destination: Destination, ctx: ExportContext) -> DataFrame:
    """The audience payload written as Parquet files for an uploader to send."""
    payload = audience_payload(spec, members, destination)
    path = f"{ctx.output_root}/payloads/{destination.name}/{spec.name}"
    payload.write.mode("overwrite").parquet(path)
    return ctx.spark.read.parquet(path)


register_exporter("csv", csv_exporter)
register_exporter("audience_payload", payload_exporter)

SEGMENT_STORE = "segments.segments"
EXPORT_LOG = "segments.export_logs"
_ID_COLUMNS = (("customer_id", T.LongType()), ("account_id", T.LongType()))


# Declared, since partition values such as run id '001' would be read as numbers,
# and a store whose first runs had no members has no file to take types from.
SEGMENT_STORE_SCHEMA = "use_case string, export_name string, run_id string, segment string, customer_id bigint, account_id bigint"
EXPORT_LOG_SCHEMA = (
    "use_case string, export_name string, run_id string, destination string, segment string, "
    "member_count bigint, export_id string, logged_at timestamp"
)


def _store_run(store: TableStore, rows: DataFrame, table: str) -> None:
    """Write one export run's rows in place of those an earlier attempt left."""
    store.create_namespace(table)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("use_case", "export_name", "run_id")
        .parquet(store.path(table))
    )


def append_segment_store(store: TableStore, spec: ExportSpec, members: DataFrame, run_id: str) -> DataFrame:
    """Store a run's members; other runs stay, and a repeated run replaces its own."""
    ids = [
        (F.col(c) if c in members.columns else F.lit(None)).cast(t).alias(c) for c, t in _ID_COLUMNS
    ]
    rows = members.select(
        F.lit(spec.use_case).alias("use_case"),
        F.lit(spec.name).alias("export_name"),
        F.lit(run_id).alias("run_id"),
        F.col("segment"),
        *ids,
    )
    _store_run(store, rows, SEGMENT_STORE)
    return read_segment_store(store)


def read_segment_store(store: TableStore) -> DataFrame:
    stored = store.spark.read.schema(SEGMENT_STORE_SCHEMA).parquet(store.path(SEGMENT_STORE))
    return stored.select("use_case", "export_name", "run_id", "segment", "customer_id", "account_id")


def append_export_log(store: TableStore, spec: ExportSpec, members: DataFrame, run_id: str) -> DataFrame:
    """Log one row per configured segment with its member count (0 if empty).

    A repeated run replaces its own rows.
    """
    spark = members.sparkSession
    counts = members.groupBy("segment").agg(F.count(F.lit(1)).alias("__n"))
    keys = spark.createDataFrame([(k,) for k, _ in spec.segments], "segment string")
    rows = keys.join(counts, "segment", "left").select(
        F.lit(spec.use_case).alias("use_case"),
        F.lit(spec.name).alias("export_name"),
        F.lit(run_id).alias("run_id"),
        F.lit(spec.destination).alias("destination"),
        F.col("segment"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("member_count"),
        F.lit(export_id(spec.name)).alias("export_id"),
        F.current_timestamp().alias("logged_at"),
    )
    _store_run(store, rows, EXPORT_LOG)
    log = store.spark.read.schema(EXPORT_LOG_SCHEMA).parquet(store.path(EXPORT_LOG))
    return log.select(rows.columns)


@dataclass
class ExportRun:
    members: DataFrame
    delivered: DataFrame
    log: DataFrame


def run_export(
    ctx: ExportContext,
    spec: ExportSpec,
    destinations: Mapping[str, Destination],
    segments: Mapping[str, DataFrame],
    snapshots: Mapping[str, EntitySnapshot],
) -> ExportRun:
    """Evaluate, enrich, store, deliver and log one export run.

    Members are written once to the segment store and everything after
    reads that stored copy, so delivery and logging see the same rows.
    """
    destination = destinations[spec.destination]
    stacked = stack_segments({k: segments[k] for k, _ in spec.segments})
    stored = append_segment_store(ctx.store, spec, stacked, ctx.run_id)
    run_rows = stored.where(
        (F.col("run_id") == ctx.run_id) & (F.col("export_name") == spec.name) & (F.col("use_case") == spec.use_case)
    )
    keys = [c for c in stacked.columns if c in dict(_ID_COLUMNS)]
    members = enrich(
        run_rows.select("segment", *keys),
        {e: (snapshots[e].frame, snapshots[e].id_column, names) for e, names in destination.attributes},
    )
    delivered = exporter_for(destination)(spec, members, destination, ctx)
    log = append_export_log(ctx.store, spec, members, ctx.run_id)
    return ExportRun(members, delivered, log)
