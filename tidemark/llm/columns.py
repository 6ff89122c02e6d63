"""Small column helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space; ``bytes.split`` and
# ``bytes.lower`` follow the same ASCII rules on UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def fold(key: Column | str, folds: int = 5) -> Column:
    """Stable fold of a row: CRC32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def row_hash(df: DataFrame) -> Column:
    """A number from all columns of a row but maps.

    Samples chosen by it take copies of a text in proportion, not all or none.
    """
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()])


def share_below(key: Column | str, wanted: int, total: int | Column) -> Column:
    """True for about ``wanted`` of ``total`` rows, the same ones in every run.

    All are taken where there are no more than ``wanted``.
    """
    drawn = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 32))
    if isinstance(total, Column):
        return drawn < F.lit(float(wanted << 32)) / total
    return F.lit(True) if total <= wanted else drawn < int((1 << 32) * (wanted / total))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    wanted = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])
