"""Look-back window masks, as Column expressions and as SQL functions.

A look-back window of ``w`` ends at an as-of time ``ts`` and covers event
times between ``ts - w`` and ``ts``.  Which ends are included is the
``closed`` argument: ``"neither"``, ``"right"``, ``"left"`` or ``"both"``.
All comparisons are on absolute instants, so the session time zone never
moves a window.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CLOSED = ("neither", "right", "left", "both")

_SPEC = re.compile(r"^\s*(\d+)\s*(d|day|days|h|hour|hours)\s*$", re.IGNORECASE)


def parse_window(spec: str | int | timedelta) -> timedelta:
    """``"30d"``, ``"30 days"``, ``"24 hours"``, ``30`` (days) or a timedelta."""
    if isinstance(spec, timedelta):
        return spec
    if isinstance(spec, int):
        return timedelta(days=spec)
    m = _SPEC.match(spec)
    if not m:
        raise ValueError(f"unsupported window length {spec!r}")
    n, unit = int(m.group(1)), m.group(2).lower()
    return timedelta(days=n) if unit.startswith("d") else timedelta(hours=n)


def window_label(spec: str | int | timedelta) -> str:
    """Suffix used in feature names: ``14d`` for 14 days, ``24h`` for 24 hours."""
    td = parse_window(spec)
    if td.seconds == 0 and td.microseconds == 0:
        return f"{td.days}d"
    return f"{int(td.total_seconds() // 3600)}h"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(td: timedelta) -> int:
    return (td.days * 86_400 + td.seconds) * 1_000_000 + td.microseconds


def in_time_window(
    ts: Column | str,
    event_time: Column | str,
    window: str | int | timedelta,
    closed: str = "neither",
) -> Column:
    """True when ``event_time`` lies in the look-back window ending at ``ts``.

    NULL when any input is NULL, like a SQL comparison.
    """
    if closed not in CLOSED:
        raise ValueError(f"closed must be one of {CLOSED}")
    ts_us = F.unix_micros(_as_col(ts))
    ev_us = F.unix_micros(_as_col(event_time))
    lower = ts_us - F.lit(_micros(parse_window(window)))
    lower_ok = ev_us >= lower if closed in ("left", "both") else ev_us > lower
    upper_ok = ev_us <= ts_us if closed in ("right", "both") else ev_us < ts_us
    return lower_ok & upper_ok


def time_windowed(
    value: Column | str,
    ts: Column | str,
    event_time: Column | str,
    window: str | int | timedelta,
    closed: str = "neither",
) -> Column:
    """``value`` when the event lies in the window, else NULL."""
    return F.when(in_time_window(ts, event_time, window, closed), _as_col(value))


# Types that SQL-authored features can mask, by the suffix of their function.
MASKED_TYPES = {"string": "STRING", "long": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}


def window_sql_functions() -> dict[str, str]:
    """DDL of the window masks for SQL text, open at both ends.

    The length is text such as ``'30 days'``.  Like :func:`in_time_window` they
    compare elapsed microseconds, so a day is 24 hours in any session zone.
    """
    age = "unix_micros(as_of) - unix_micros(event_time)"
    length = "unix_micros(to_timestamp('2000-01-01 00:00:00Z') + look_back) - unix_micros(to_timestamp('2000-01-01 00:00:00Z'))"
    arguments = "as_of TIMESTAMP, event_time TIMESTAMP, look_back INTERVAL"
    made = {"is_time_window": f"({arguments}) RETURNS BOOLEAN RETURN {age} > 0 AND {age} < {length}"}
    for suffix, kind in MASKED_TYPES.items():
        made[f"time_windowed_{suffix}"] = (
            f"(masked {kind}, {arguments}) RETURNS {kind} RETURN IF(is_time_window(as_of, event_time, look_back), masked, NULL)"
        )
    return {name: f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{rest}" for name, rest in made.items()}


def register_window_functions(spark: SparkSession) -> list[str]:
    """Register the window mask functions for SQL text in this session.

    They are SQL functions, so Catalyst inlines their bodies into the plan
    and no Python runs per row.
    """
    functions = window_sql_functions()
    for ddl in functions.values():
        spark.sql(ddl)
    return list(functions)
