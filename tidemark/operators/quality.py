"""Data-quality checks on a feature group's frame, evaluated in one pass.

Each check has a name, the column it reads, a metric and a pass rule.
:func:`run_checks` computes every metric in a single aggregation and
returns one report row per check: ``(check, column, value, passed)``.
A NULL metric never passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.functions.text import matches_pattern


@dataclass(frozen=True)
class InvalidCount:
    """Number of non-NULL values failing a pattern; passes when it is 0."""

    column: str
    pattern: str

    @property
    def name(self) -> str:
        return f"invalid_count({self.column}) = 0"

    def metric(self) -> Column:
        col = F.col(self.column)
        return F.count_if(col.isNotNull() & ~matches_pattern(col, self.pattern)).cast("double")

    def passes(self, value: Column) -> Column:
        return value == 0


@dataclass(frozen=True)
class MissingPercent:
    """Share of NULL values in percent; passes when below ``limit``."""

    column: str
    limit: float

    @property
    def name(self) -> str:
        return f"missing_percent({self.column}) < {self.limit:g}%"

    def metric(self) -> Column:
        nulls = F.count_if(F.col(self.column).isNull()).cast("double")
        return F.try_divide(F.lit(100.0) * nulls, F.count(F.lit(1)).cast("double"))

    def passes(self, value: Column) -> Column:
        return value < F.lit(float(self.limit))


@dataclass(frozen=True)
class AverageFailsBelow:
    """Mean of the non-NULL values; fails when below ``threshold``."""

    column: str
    threshold: float

    @property
    def name(self) -> str:
        return f"avg({self.column})"

    def metric(self) -> Column:
        return F.avg(F.col(self.column)).cast("double")

    def passes(self, value: Column) -> Column:
        return ~(value < F.lit(float(self.threshold)))


Check = InvalidCount | MissingPercent | AverageFailsBelow


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One report row per check, all metrics from a single aggregation."""
    if not checks:
        raise ValueError("no checks to run")
    metrics = df.agg(*[c.metric().alias(f"m{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check"),
                F.lit(c.column).alias("column"),
                F.col(f"m{i}").alias("value"),
                F.coalesce(c.passes(F.col(f"m{i}")), F.lit(False)).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return metrics.select(F.inline(rows))


def drift_report(frame: DataFrame, features: Sequence[str], ts_col: str = "timestamp") -> DataFrame:
    """Per as-of time and feature, the share of missing values and the mean.

    ``frame`` has a row for each spine key, before defaults are filled, so the
    figures are known before a run is stored.  Text has no mean.
    """
    numeric = {f.name for f in frame.schema if isinstance(f.dataType, NumericType)}
    missing = lambda f: F.lit(100.0) * F.count_if(F.col(f).isNull()) / F.count(F.lit(1))
    mean = lambda f: F.avg(f) if f in numeric else F.lit(None)
    figures = [
        F.struct(F.lit(f).alias("feature"), missing(f).alias("missing_percent"), mean(f).cast("double").alias("mean"))
        for f in features
    ]
    return frame.groupBy(ts_col).agg(F.array(*figures).alias("figures")).select(ts_col, F.inline("figures"))
