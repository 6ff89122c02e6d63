"""String predicates and identifiers used by features, checks and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid e-mail: letters, digits and dots, an @, then letters, digits, hyphens
# and dots, and nothing else.  This is the feature's declared validity pattern
# "^[a-zA-Z0-9.]+@[a-zA-Z0-9-.]+$" with the end anchor written as \z, because
# Java's $ would also accept a value ending in a line break.
EMAIL_VALID_PATTERN = r"^[a-zA-Z0-9.]+@[a-zA-Z0-9-.]+\z"


def contains_keyword(url: Column | str, keyword: str, case_sensitive: bool = False) -> Column:
    """Substring test on a URL; lower-cases the URL unless ``case_sensitive``.

    Diacritics are not folded and spaces are not trimmed.
    """
    col = F.col(url) if isinstance(url, str) else url
    return col.contains(keyword) if case_sensitive else F.lower(col).contains(keyword)


def matches_pattern(col: Column | str, pattern: str) -> Column:
    """Regular-expression validity test (Java syntax); NULL for a NULL value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(pattern)


def md5_hex(text: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 bytes of a string."""
    c = F.col(text) if isinstance(text, str) else text
    return F.md5(c.cast("binary"))
