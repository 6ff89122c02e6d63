"""Training and scoring sets: a spine plus features looked up as of each row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.operators.asof import asof_lookup
from tidemark.operators.history import read_history
from tidemark.plans.customer_features import CUSTOMER_GROUPS
from tidemark.plans.specs import Entity, FeatureGroup
from tidemark.sources.tables import TableStore


@dataclass(frozen=True)
class FeatureLookup:
    """Features of one stored table, fetched by id as of the spine's time."""

    table: str
    features: tuple[str, ...]
    lookup_key: str = "customer_id"
    timestamp_lookup_key: str = "timestamp"


def _owning_groups(lookup: FeatureLookup, groups: Sequence[FeatureGroup]) -> list[tuple[FeatureGroup, list[str]]]:
    out = []
    for g in groups:
        if g.table != lookup.table:
            continue
        names = [f for f in lookup.features if f in g.feature_names()]
        if names:
            out.append((g, names))
    missing = set(lookup.features) - {f for _, names in out for f in names}
    if missing:
        raise KeyError(f"features not in table {lookup.table}: {sorted(missing)}")
    return out


def training_set(
    store: TableStore,
    entity: Entity,
    spine: DataFrame,
    lookups: Sequence[FeatureLookup],
    label: str = "target",
    groups: Sequence[FeatureGroup] = CUSTOMER_GROUPS,
) -> DataFrame:
    """One row per spine row: id, timestamp, looked-up features, then the label.

    Each feature is resolved in the history of the group that computes it,
    so the newest row of one group never hides another group's values.
    """
    base_cols = [c for c in spine.columns if c != label]
    out = spine
    feature_order = []
    for lookup in lookups:
        for group, names in _owning_groups(lookup, groups):
            history = read_history(store, entity.history_table(group.name))
            out = asof_lookup(out, history, names, lookup.lookup_key, lookup.timestamp_lookup_key)
        feature_order.extend(lookup.features)
    return out.select(*base_cols, *feature_order, label)
