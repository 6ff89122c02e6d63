"""Attribute features, assembly of groups sharing a table, and defaults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.spine import spine_keys


def attribute_features(
    dimension: DataFrame,
    spine: DataFrame,
    columns: list[str],
    id_col: str = "customer_id",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Stamp each distinct spine key with the dimension's current attributes.

    The dimension has no history, so every as-of time gets today's values.
    Keys whose id is missing from the dimension give no row.
    """
    keys = spine_keys(spine, id_col, ts_col)
    return keys.join(dimension.select(id_col, *columns), id_col, "inner").select(id_col, ts_col, *columns)


def assemble(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join of groups on their keys; a group lacking a key gives NULLs."""

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        la, lb = a.alias("a"), b.alias("b")
        cond = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
        rest_a = [c for c in a.columns if c not in keys]
        rest_b = [c for c in b.columns if c not in keys]
        return la.join(lb, cond, "full").select(
            *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
            *[F.col(f"a.{c}") for c in rest_a],
            *[F.col(f"b.{c}") for c in rest_b],
        )

    return reduce(join, frames)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL by each column's declared default, keeping the column type."""
    types = dict(df.dtypes)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c)
            if c in defaults and defaults[c] is not None
            else F.col(c)
            for c in df.columns
        ]
    )
