"""Quality filter that cleans line by line before it judges a document.

Each line is held against punctuation, navigation and boilerplate rules.  A long
line that merely mentions a boilerplate phrase is text.  Lines that break a rule are removed, and a document that loses too many of its words
this way is rejected, as is one that fails the base counts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Words that end in doubled marks or in symbols, as in "BUY!!" or "text###".
MARKED_WORD = re.compile(rb"(?:[!?]{2,}|[#*$%&<>~^=]{2,})[.,;:]?(?=[\x20\x09-\x0D]|$)")
# Signs that part the items of menus and breadcrumbs.
SEPARATOR = re.compile(rb"(?:^|[\x20\t])(?:\||>|/|\xc2\xbb|\xc2\xb7|\xe2\x80\xa2|\xe2\x80\xba)(?=[\x20\t]|$)")
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie|enable javascript"
    rb"|lorem ipsum|subscribe to our|click here|sign up|log ?in to|copyright (?:\(c\)|\xc2\xa9|[0-9]{4})"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the filter; shares are of words.

    ``min_words`` and ``max_repeated`` are the base counts' limits.
    """

    min_words: int = 50
    max_repeated: float = 0.5
    max_marked: float = 0.2  # marked words in a line
    max_parted: float = 0.2  # separators in a line
    phrase_words: int = 25  # longest line, in words, that one boilerplate phrase condemns
    max_removed: float = 0.5  # words in removed lines of a document

    def keeps_line(self, line: bytes, words: int) -> bool:
        """Whether a line reads as text; a line without words always does."""
        if not words:
            return True
        if len(MARKED_WORD.findall(line)) > self.max_marked * words:
            return False
        if len(SEPARATOR.findall(line)) > self.max_parted * words:
            return False
        phrases = len(BOILERPLATE.findall(line.lower()))
        return not phrases or words > self.phrase_words * phrases


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text holds more than once."""
    windows = list(zip(*[words[i:] for i in range(size)]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + size - max(at, upto)
            upto = at + size
    return covered


def measure(text: str | None, rules: LineRules) -> tuple[str, int, int, int, int, int, bool, bool]:
    """The cleaned text, the counts, and whether the text fails them and is kept."""
    text = text or ""
    lines = text.encode().split(b"\n")
    split = [line.split() for line in lines]
    words = [w for line in split for w in line]
    seen: set[bytes] = set()
    duplicates = 0
    for line, own in zip(lines, split):
        if own:
            duplicates += line in seen
            seen.add(line)
    repeated = repeated_words(words)
    fine = [rules.keeps_line(line, len(own)) for line, own in zip(lines, split)]
    removed = sum(len(own) for own, good in zip(split, fine) if not good)
    failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return (
        b"\n".join(line for line, good in zip(lines, fine) if good).decode(),
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated,
        failed,
        not failed and removed <= rules.max_removed * len(words),
    )


FIELDS = {
    "cleaned": pa.string(),
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}


def judge(text: Column | str, rules: LineRules = LineRules(), cleaned: bool = True) -> Column:
    """Struct of :data:`FIELDS` for each text; a null text is an empty one.

    Without ``cleaned`` the field of that name is null.
    """
    types = ", ".join(f"{n} {'string' if n == 'cleaned' else 'boolean' if t == pa.bool_() else 'bigint'}" for n, t in FIELDS.items())

    @F.arrow_udf(f"struct<{types}>")
    def judged(texts: pa.Array) -> pa.Array:
        rows = [measure(t, rules) for t in texts.to_pylist()]
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        if not cleaned:
            columns[0] = [None] * len(rows)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], names=list(FIELDS))

    return judged(text)


def filter_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that are kept, with their failing lines removed from ``text``."""
    column = "_judged"
    while column in docs.columns:
        column += "_"
    return docs.withColumn(column, judge(text, rules)).where(f"{column}.kept").withColumn(text, F.col(f"{column}.cleaned")).drop(column)
