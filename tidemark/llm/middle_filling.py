"""Fill-in-the-middle training texts, cut by means of a wavelet matrix.

A text is cut in two places into prefix, middle and suffix, and the middle is
moved to the end behind marks, so that a model learns to fill gaps.  Cuts are
given in units, characters or words, while texts are UTF-8 bytes.  Every byte has
a class: it continues a character, is white space, begins a word, or begins
another character of one.  A wavelet matrix over the classes of a batch's texts
counts each class before any place.  Counts of the classes that begin a unit add
up to the number of units before a place, and bisection on them finds the bytes
where all cuts of the batch lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import drop_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BYTES_AT_ONCE = 1 << 22

INSIDE, SPACE, WORD, LETTER = range(4)
# The classes of bytes that begin a unit.
UNITS = {"characters": (SPACE, WORD, LETTER), "words": (WORD,)}


@dataclass(frozen=True)
class Bits:
    """A row of bits that counts those set before any place."""

    words: np.ndarray
    before: np.ndarray

    @staticmethod
    def of(flags: np.ndarray) -> Bits:
        packed = np.packbits(flags, bitorder="little")
        words = np.zeros(len(flags) // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        return Bits(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Counts each of the classes 0 to 3 before any place of a sequence."""

    def __init__(self, classes: np.ndarray):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in (1, 0):
            flags = classes >> bit & 1 == 1
            self.levels.append((bit, Bits.of(flags), len(flags) - int(flags.sum())))
            classes = np.concatenate([classes[~flags], classes[flags]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How often ``kind`` occurs before each place of ``at``."""
        low, high = np.zeros_like(at), at
        for bit, flags, zeros in self.levels:
            if kind >> bit & 1:
                low, high = zeros + flags.rank(low), zeros + flags.rank(high)
            else:
                low, high = low - flags.rank(low), high - flags.rank(high)
        return high - low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    space = (data == 32) | (data - np.uint8(9) < 5)
    fresh = np.concatenate([[True], space[:-1]]) if len(data) else space
    fresh[starts[starts < len(data)]] = True
    kinds = np.where(space, SPACE, np.where(fresh, WORD, LETTER)).astype(np.uint8)
    kinds[data & 0xC0 == 0x80] = INSIDE
    return kinds


@dataclass(frozen=True)
class UnitIndex:
    """Counts and finds units in texts laid end to end."""

    matrix: WaveletMatrix
    kinds: tuple[int, ...]

    def before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, at) for kind in self.kinds)

    def after(self, units: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last places from ``low`` to ``high`` with no more than ``units`` before them."""
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.before(middle) <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about :data:`BYTES_AT_ONCE`; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1
        yield first, (last := max(first + 1, last))
        first = last


def cut(texts: pa.Array, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For UTF-8 texts without nulls: how many units each has, and after how many
    units and bytes its two cuts lie.

    A cut lies after ``draw % (units + 1)`` units, the lesser one first.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    total, units, places = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64), np.zeros((2, len(texts)), np.int64)
    for first, last in slices(offsets):
        ends = offsets[first : last + 1] - offsets[first]
        starts, ends = ends[:-1], ends[1:]
        part = data[offsets[first] : offsets[last]]
        index = UnitIndex(WaveletMatrix(byte_classes(part, starts)), UNITS[unit])
        past = index.before(starts)
        total[first:last] = index.before(ends) - past
        units[:, first:last] = np.sort([draw[first:last] % (total[first:last] + 1) for draw in draws], axis=0)
        for wanted, found in zip(units, places):
            found[first:last] = index.after(past + wanted[first:last], starts, ends) - starts
    return total, units, places


def draws_of(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from a row's key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "characters", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1
) -> DataFrame:
    """``docs`` with ``n, form, prefix_units, middle_units`` and ``output``.

    ``form`` is ``plain`` for texts that stay as they are: some drawn by the key,
    empty ones, and those that hold a mark.  Others are ``psm``, prefix, suffix
    and middle behind their marks, or ``spm`` with the suffix first.  The units of
    prefix and middle are null for plain texts.  Null texts are empty ones, null
    keys draw like an empty key, and columns of these names are replaced.
    """
    first, second, third, fourth = draws_of(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (third % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    @F.arrow_udf("struct<n bigint, prefix_units bigint, middle_units bigint, output string>")
    def moved(texts: pa.Array, forms: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        total, units, places = cut(texts, [one.to_numpy(), two.to_numpy()], unit)
        made = []
        for value, how, a, b in zip(texts, forms.to_pylist(), *places.tolist()):
            value = value.as_py()
            prefix, middle, suffix = value[:a], value[a:b], value[b:]
            made.append(value if how == "plain" else b"".join([p, prefix, s, suffix, m, middle] if how == "psm" else [s, suffix, p, prefix, m, middle]))
        cuts = pa.compute.not_equal(forms, "plain")
        columns = [pa.compute.if_else(cuts, pa.array(u), None) for u in (units[0], units[1] - units[0])]
        return pa.StructArray.from_arrays([pa.array(total), *columns, pa.array(made, pa.binary()).cast(pa.string())], names=["n", "prefix_units", "middle_units", "output"])

    added = ["n", "form", "prefix_units", "middle_units", "output"]
    struct = moved(whole.cast("binary"), form, first, second)
    given = drop_columns(docs, added).columns
    made = docs.select(*[F.col(f"`{c}`") for c in given], form.alias("form"), struct.alias("output"))
    return made.select(*[F.col(f"`{c}`") for c in given], "output.n", "form", "output.prefix_units", "output.middle_units", "output.output")


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`rearrange` was given, from what it made of it."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    between = lambda a, b: F.split_part(F.split_part(output, F.lit(a), F.lit(2)), F.lit(b), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
