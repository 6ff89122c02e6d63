"""Specs for entities, feature groups and their metadata."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.quality import Check


@dataclass(frozen=True)
class Entity:
    """A keyed subject of features, such as a customer or an account."""

    name: str
    id_column: str
    id_type: str = "bigint"

    @property
    def namespace(self) -> str:
        return f"features_{self.name}"

    @property
    def latest_table(self) -> str:
        return f"{self.namespace}.features_{self.name}_latest"

    @property
    def metadata_table(self) -> str:
        return f"{self.namespace}.metadata"

    def history_table(self, group: str) -> str:
        return f"{self.namespace}.{group}"


@dataclass(frozen=True)
class FeatureSpec:
    """One feature or a template of several; ``{placeholders}`` expand by the group."""

    template: str
    description: str
    fillna_with: object = None
    tags: tuple[str, ...] = ()


@dataclass(frozen=True)
class RunParams:
    """Parameters of one feature run."""

    target: str
    as_of: datetime | None = None
    shift_days: int = 0
    # True when every spine time is known to be a UTC midnight (backfills).
    midnight_times: bool = False
    # The spine's as-of times when they are a known short list (backfills).
    as_of_times: tuple = ()
    # Earliest and latest spine time of a run for a named target, once known.
    time_range: tuple[datetime, datetime] | None = None

    @property
    def grain(self) -> str:
        if self.midnight_times:
            return "day"
        return "exact" if self.time_range else "auto"

    @property
    def single_time(self) -> datetime | None:
        """The one spine time of a 'no target' run, else None."""
        from tidemark.operators.spine import NO_TARGET, spine_time

        if self.target == NO_TARGET and self.as_of is not None:
            return spine_time(self.as_of, self.shift_days)
        return None


# compute(inputs, spine, params) -> frame keyed by (id, timestamp), one row
# per distinct spine key, NULL where the group found nothing (unfilled).
Compute = Callable[[Mapping[str, DataFrame], DataFrame, RunParams], DataFrame]


@dataclass(frozen=True)
class FeatureGroup:
    """A query keyed by (entity id, timestamp) with metadata and checks."""

    name: str
    entity: Entity
    table: str
    category: str
    features: tuple[FeatureSpec, ...]
    compute: Compute
    placeholders: tuple[tuple[str, tuple[str, ...]], ...] = ()
    checks: tuple[Check, ...] = field(default=())

    def expanded(self) -> list[tuple[str, FeatureSpec, dict[str, str]]]:
        """Concrete (feature name, spec, placeholder values) in column order."""
        out = []
        values = dict(self.placeholders)
        for spec in self.features:
            used = [f for _, f, _, _ in string.Formatter().parse(spec.template) if f]
            order = [p for p, _ in self.placeholders if p in used]
            # The last placeholder of the group varies fastest.
            for combo in itertools.product(*[values[p] for p in order]):
                binding = dict(zip(order, combo))
                out.append((spec.template.format(**binding), spec, binding))
        return out

    def feature_names(self) -> list[str]:
        return [name for name, _, _ in self.expanded()]

    def defaults(self) -> dict[str, object]:
        return {name: spec.fillna_with for name, spec, _ in self.expanded()}


METADATA_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("dtype", T.StringType()),
        T.StructField("fillna_with", T.StringType()),
    ]
)


def metadata_rows(groups: list[FeatureGroup], dtypes: Mapping[str, str]) -> list[tuple]:
    """One row per concrete feature, placeholders filled in name and description."""
    rows = []
    for g in groups:
        for name, spec, binding in g.expanded():
            default = None if spec.fillna_with is None else str(spec.fillna_with)
            rows.append(
                (
                    g.entity.name,
                    name,
                    g.table,
                    g.category,
                    spec.description.format(**binding),
                    list(spec.tags),
                    dtypes.get(name),
                    default,
                )
            )
    return rows


def metadata_frame(spark: SparkSession, groups: list[FeatureGroup], dtypes: Mapping[str, str]) -> DataFrame:
    """Feature metadata as a DataFrame; its size is the number of declared features."""
    return spark.createDataFrame(metadata_rows(groups, dtypes), METADATA_SCHEMA)
