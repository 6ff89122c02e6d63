"""Point-in-time windowed aggregation of event tables over a spine.

For each distinct spine key ``(id, ts)`` the events of that id known at
``ts`` are aggregated once per look-back window, all windows in one pass.
A key without any known event gives no row (the sparse form); ``dense=True``
returns every spine key instead, with NULL where nothing was aggregated.

Two physical shapes are used, both plain DataFrame plans:

* **Day buckets.**  When every spine time is a UTC midnight and every
  window is a whole number of days, window edges fall on midnights only.
  Events are first combined per ``(id, bucket)``, where a bucket is either
  one exact midnight instant or the open interval between two midnights
  (represented by its noon).  The combine runs map-side, so an id holding
  a third of all events shrinks to two rows per day before any shuffle,
  and the spine join fans out by calendar days, never by event count.
* **Exact.**  Spine rows at other times join raw events on the id with the
  cutoff as a residual condition.  Each id's events are split into a few
  shares, joined and aggregated apart and then combined, so that one task
  never gets all events of an id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import in_time_window, parse_window, window_label
from tidemark.operators.spine import as_utc, id_partitions, is_utc_midnight, spine_keys

_AGGS = ("sum", "count", "min", "max", "distinct", "median")
_ASOF = "__asof"
_BUCKET = "__bucket"
_DAY_US = 86_400 * 1_000_000
# Sizes of the sketches behind distinct counts and medians.
HLL_BITS = 12
KLL_SIZE = 200
_SHARE = "__share"
_SHARES = 16  # parts of each id's events in the exact form; spine keys are repeated as often


@dataclass(frozen=True)
class WindowedColumn:
    """One aggregate of an event expression over a look-back window."""

    name: str
    value: Column
    agg: str = "sum"

    def __post_init__(self):
        if self.agg not in _AGGS:
            raise ValueError(f"agg must be one of {_AGGS}")


def sum_windowed(name: str, value: Column) -> WindowedColumn:
    return WindowedColumn(name, value, "sum")


def count_windowed(name: str, value: Column) -> WindowedColumn:
    return WindowedColumn(name, value, "count")


def min_windowed(name: str, value: Column) -> WindowedColumn:
    return WindowedColumn(name, value, "min")


def max_windowed(name: str, value: Column) -> WindowedColumn:
    return WindowedColumn(name, value, "max")


def distinct_windowed(name: str, value: Column) -> WindowedColumn:
    """Estimated number of distinct values, usually within 3 % and near exact below 100."""
    return WindowedColumn(name, value, "distinct")


def median_windowed(name: str, value: Column) -> WindowedColumn:
    """A median whose rank is within 2 % of the middle, exact for up to 200 values."""
    return WindowedColumn(name, value, "median")


ColumnsFn = Callable[[str], Sequence[WindowedColumn]]


def _partial(kind: str, col: Column) -> Column:
    """What a part of the events tells; parts can be merged."""
    if kind == "distinct":
        return F.hll_sketch_agg(col, F.lit(HLL_BITS))
    if kind == "median":
        return F.kll_sketch_agg_double(col.cast("double"), F.lit(KLL_SIZE))
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[kind](col)


def _merged(kind: str, col: Column) -> Column:
    """The parts of a window as one."""
    if kind == "count":
        return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))
    if kind == "distinct":
        return F.hll_union_agg(col)
    if kind == "median":
        return F.kll_merge_agg_double(col)
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](col)


def _value(kind: str, col: Column) -> Column:
    """The result that a merged part stands for."""
    if kind == "distinct":
        return F.hll_sketch_estimate(col).cast("double")
    if kind == "median":
        return F.when(F.kll_sketch_get_n_double(col) > 0, F.kll_sketch_get_quantile_double(col, F.lit(0.5)))
    return col


def _bucket_time(time_col: str) -> Column:
    us = F.unix_micros(F.col(time_col))
    day = us - F.pmod(us, F.lit(_DAY_US))
    rep = F.when(us == day, us).otherwise(day + F.lit(_DAY_US // 2))
    return F.timestamp_micros(rep)


def windowed_agg(
    events: DataFrame,
    spine: DataFrame,
    *,
    time_col: str,
    windows: Sequence[str | int | timedelta] = (),
    columns_fn: ColumnsFn | None = None,
    columns: Sequence[tuple[str | int | timedelta, WindowedColumn]] = (),
    id_col: str = "customer_id",
    ts_col: str = "timestamp",
    closed: str = "right",
    dense: bool = False,
    cutoff: str | datetime = "row",
    as_of: datetime | str | None = None,
    grain: str = "auto",
    as_of_times: Sequence[datetime | str] | None = None,
    time_range: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Aggregate events per spine key and look-back window.

    ``columns_fn(window_label)`` returns the :class:`WindowedColumn` list for
    one window; each value is aggregated over the events inside that window.
    ``columns`` states further ones outright, each with its window.
    ``cutoff="row"`` keeps events at or before each key's own time; a
    timestamp instead keeps events at or before that run time, whatever the
    key's time (groups then exist for NULL times too).  ``as_of`` tells the
    planner that every spine row has that one time, which lets the cutoff
    reach the Parquet scan.  ``as_of_times`` says the same for a short list
    of times (a backfill).  ``grain`` is ``"day"`` (spine times are UTC
    midnights), ``"exact"`` or ``"auto"`` (split the spine by that test).
    ``time_range`` says that all spine times lie between two moments, so that
    the scan can leave out events outside of them.

    With known as-of times each event (or day bucket) is expanded only to
    the times whose windows can hold it and aggregated per (id, time) before
    meeting the spine, so nothing is joined pair by pair.
    """
    stated = [(w, wc) for w in windows for wc in columns_fn(window_label(w))] + list(columns)
    specs = [(window_label(w), parse_window(w), wc) for w, wc in stated]
    spans = [span for _, span, _ in specs]
    whole_days = all(s.seconds == 0 and s.microseconds == 0 for s in spans)
    global_cut = None if cutoff == "row" else as_utc(cutoff)
    longest = max(spans)

    keys = spine_keys(spine, id_col, ts_col).withColumnRenamed(ts_col, _ASOF)
    ev = events.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())
    if global_cut is not None:
        ev = ev.where(F.col(time_col) <= F.lit(global_cut))
    if as_of is not None and global_cut is None:
        moment = as_utc(as_of)
        ev = ev.where(F.col(time_col) <= F.lit(moment))
        if dense:
            ev = ev.where(F.col(time_col) >= F.lit(moment - longest))
    if time_range is not None and global_cut is None:
        ev = ev.where(F.col(time_col) <= F.lit(as_utc(time_range[1])))
        if dense:
            ev = ev.where(F.col(time_col) >= F.lit(as_utc(time_range[0]) - longest))

    day_ok = whole_days and (global_cut is None or is_utc_midnight(global_cut))
    known = [as_utc(as_of)] if as_of is not None else [as_utc(t) for t in (as_of_times or [])]
    if known and global_cut is None:
        if as_of is None:
            ev = ev.where(F.col(time_col) <= F.lit(max(known)))
            if dense:
                ev = ev.where(F.col(time_col) >= F.lit(min(known) - longest))
        # Day buckets pay off when each event would otherwise be expanded to
        # several as-of times; for one time they only add a shuffle.
        bucketed = len(set(known)) > 1 and day_ok and all(is_utc_midnight(t) for t in known)
        times = sorted(set(known))
        if len(times) > 1:
            rows = spine.select(id_col, F.col(ts_col).alias(_ASOF))
            out = _stacked(ev, rows, specs, id_col, time_col, closed, dense, longest, times, bucketed)
            return out.select(id_col, F.col(_ASOF).alias(ts_col), *[wc.name for _, _, wc in specs])
        out = _expanded(ev, specs, id_col, time_col, closed, dense, longest, times, bucketed)
        return _finish(out, keys, specs, id_col, ts_col, dense)
    if as_of is not None and grain == "auto":
        grain = "day" if is_utc_midnight(as_of) else "exact"
    if not day_ok:
        grain = "exact"

    parts = []
    if grain in ("day", "auto"):
        day_keys = keys
        if grain == "auto":
            day_keys = keys.where(F.pmod(F.unix_micros(F.col(_ASOF)), F.lit(_DAY_US)) == 0)
        parts.append(_bucketed(ev, day_keys, specs, id_col, time_col, closed, dense, global_cut, longest))
    if grain in ("exact", "auto"):
        exact_keys = keys
        if grain == "auto":
            exact_keys = keys.where(
                (F.pmod(F.unix_micros(F.col(_ASOF)), F.lit(_DAY_US)) != 0) | F.col(_ASOF).isNull()
            )
        parts.append(_exact(ev, exact_keys, specs, id_col, time_col, closed, dense, global_cut, longest))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish(out, keys, specs, id_col, ts_col, dense, restrict=False)


def _finish(out, keys, specs, id_col, ts_col, dense, restrict=True):
    names = [wc.name for _, _, wc in specs]
    if not dense and restrict:
        out = out.join(keys, [id_col, _ASOF], "left_semi")
    if dense:
        k, o = keys.alias("k"), out.alias("o")
        cond = (F.col(f"k.{id_col}") == F.col(f"o.{id_col}")) & F.col(f"k.{_ASOF}").eqNullSafe(
            F.col(f"o.{_ASOF}")
        )
        out = k.join(o, cond, "left").select(
            F.col(f"k.{id_col}").alias(id_col), F.col(f"k.{_ASOF}").alias(_ASOF), *[F.col(f"o.{n}") for n in names]
        )
    return out.select(F.col(id_col), F.col(_ASOF).alias(ts_col), *names)


def _cut(time: Column, asof: Column, global_cut, dense: bool, longest: timedelta, closed: str) -> Column:
    cond = time <= asof if global_cut is None else F.lit(True)
    if dense and global_cut is None:
        # Events older than the longest window change no value, only whether
        # a sparse row exists; dense output does not need them.
        lower = F.timestamp_micros(F.unix_micros(asof) - F.lit(int(longest.total_seconds() * 1_000_000)))
        cond = cond & (time >= lower)
    return cond


def _exact(ev, keys, specs, id_col, time_col, closed, dense, global_cut, longest):
    shares = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_SHARES - 1).cast("bigint")))
    split = ev.withColumn(_SHARE, F.pmod(F.xxhash64(time_col), F.lit(_SHARES).cast("bigint")))
    joined = split.join(keys.withColumn(_SHARE, shares), [id_col, _SHARE], "inner").where(
        _cut(F.col(time_col), F.col(_ASOF), global_cut, dense, longest, closed)
    )
    aggs = [
        _partial(wc.agg, F.when(in_time_window(F.col(_ASOF), F.col(time_col), span, closed), wc.value)).alias(
            wc.name
        )
        for _, span, wc in specs
    ]
    partial = joined.groupBy(id_col, _ASOF, _SHARE).agg(*aggs)
    return partial.groupBy(id_col, _ASOF).agg(*[_value(wc.agg, _merged(wc.agg, F.col(wc.name))).alias(wc.name) for _, _, wc in specs])


def _day_buckets(ev, specs, id_col, time_col):
    partial_names: dict[tuple[str, str], str] = {}
    partials = []
    for _, _, wc in specs:
        key = (str(wc.value), wc.agg)
        if key not in partial_names:
            alias = f"__p{len(partial_names)}"
            partial_names[key] = alias
            partials.append(_partial(wc.agg, wc.value).alias(alias))
    combined = ev.withColumn(_BUCKET, _bucket_time(time_col)).groupBy(id_col, _BUCKET).agg(*partials)
    return combined, partial_names


def _expanded(ev, specs, id_col, time_col, closed, dense, longest, times, bucketed):
    """Aggregate per (id, as-of time) for a known list of as-of times."""
    if bucketed:
        base, partial_names = _day_buckets(ev, specs, id_col, time_col)
        tcol = _BUCKET
    else:
        base, partial_names, tcol = ev, None, time_col
    exploded = base.select("*", F.explode(_holding(times, tcol, dense, longest)).alias(_ASOF))
    return exploded.groupBy(id_col, _ASOF).agg(*_window_aggs(specs, tcol, closed, partial_names))


def _stacked(ev, spine, specs, id_col, time_col, closed, dense, longest, times, bucketed):
    """As :func:`_expanded`, then met with the spine, for several as-of times.

    Spine rows and events are dealt out together by id alone, before events are
    repeated for each time, so neither the repeated rows nor a join is shuffled.
    """
    if bucketed:
        base, partial_names = _day_buckets(ev, specs, id_col, time_col)
        tcol = _BUCKET
    else:
        base, partial_names, tcol = ev, None, time_col
    wanted, parts = "__wanted", "__event"
    rows = base.withColumn(parts, F.lit(True)).unionByName(spine.withColumnRenamed(_ASOF, wanted), allowMissingColumns=True)
    rows = rows.repartition(id_partitions(spine), id_col)
    moments = F.when(F.col(parts), _holding(times, tcol, dense, longest)).otherwise(F.array(wanted))
    exploded = rows.select("*", F.explode(moments).alias(_ASOF))
    has_event, has_key = F.max(parts).alias(parts), F.max(F.col(parts).isNull()).alias(wanted)
    out = exploded.groupBy(id_col, _ASOF).agg(*_window_aggs(specs, tcol, closed, partial_names), has_event, has_key)
    out = out.where(F.col(wanted) if dense else F.col(wanted) & F.col(parts))
    return out.select(id_col, _ASOF, *[F.when(F.col(parts), F.col(wc.name)).alias(wc.name) for _, _, wc in specs])


def _holding(times, tcol, dense, longest):
    """The as-of times whose windows can hold an event."""
    longest_us = int(longest.total_seconds() * 1_000_000)

    def may_hold(t):
        cond = F.col(tcol) <= t
        if dense:
            cond = cond & (F.col(tcol) >= F.timestamp_micros(F.unix_micros(t) - F.lit(longest_us)))
        return cond

    return F.filter(F.array(*[F.lit(t).cast("timestamp") for t in times]), may_hold)


def _window_aggs(specs, tcol, closed, partial_names):
    aggs = []
    for _, span, wc in specs:
        inside = in_time_window(F.col(_ASOF), F.col(tcol), span, closed)
        if partial_names:
            part = F.col(partial_names[(str(wc.value), wc.agg)])
            aggs.append(_value(wc.agg, _merged(wc.agg, F.when(inside, part))).alias(wc.name))
        else:
            aggs.append(_value(wc.agg, _partial(wc.agg, F.when(inside, wc.value))).alias(wc.name))
    return aggs


def _bucketed(ev, keys, specs, id_col, time_col, closed, dense, global_cut, longest):
    combined, partial_names = _day_buckets(ev, specs, id_col, time_col)
    joined = combined.join(keys, id_col, "inner").where(
        _cut(F.col(_BUCKET), F.col(_ASOF), global_cut, dense, longest, closed)
    )
    aggs = []
    for _, span, wc in specs:
        part = F.col(partial_names[(str(wc.value), wc.agg)])
        masked = F.when(in_time_window(F.col(_ASOF), F.col(_BUCKET), span, closed), part)
        aggs.append(_value(wc.agg, _merged(wc.agg, masked)).alias(wc.name))
    return joined.groupBy(id_col, _ASOF).agg(*aggs)
