"""Deterministic uniform score derived from an id.

The score is the first 8 hexadecimal digits of ``md5("<seed>:<id>")`` read
as an unsigned 32-bit integer and divided by 2^32, a value in [0, 1).  Unlike
``rand(seed)`` it does not depend on partitioning, so a customer gets the same
score in batch, in a stream and after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(id_col: Column | str, seed: int = 10) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return high.cast("double") / F.lit(float(2**32))
