"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of a text's word
shingles have it set, so texts that share most shingles differ in few bits.
Fingerprints are cut into blocks.  Two of them that differ in at most ``d`` bits
agree on all but ``d`` blocks, so a join on every choice of that many equal
blocks meets each close pair; its distance is then verified.

Groups of copies may be very large, so pairs inside a group are never listed.
Each block value first links its members to one hub, the fingerprint with the
most documents.  Only members that this leaves outside the hub's component are
then compared with the others.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import checkpointed

SEED = 42
BITS = 64
ROWS_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of UTF-8 text; 0 without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    windows = zip(*[words[i:] for i in range(min(shingle, len(words)))])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w, SEED) for w in map(b" ".join, windows)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[at : at + ROWS_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null text gives 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    text = F.col(text) if isinstance(text, str) else text
    return of(text.cast("binary"))


def block_masks(max_bits: int, count: int) -> list[int]:
    """Masks over every choice of blocks that a close pair may agree on.

    More blocks make longer keys but more of them; keys are chosen long enough
    that ``count`` unrelated fingerprints seldom share one.
    """
    equal = 2
    while equal < 5 and BITS * equal / (max_bits + equal) + 3 < math.log2(count + 1):
        equal += 1
    cuts = [round(BITS * i / (max_bits + equal)) for i in range(max_bits + equal + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = (sum(choice) for choice in combinations(blocks, equal))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node, root`` for the linked fingerprints among ``prints(fp, n)``.

    ``fp`` must be unique; ``n`` is how many documents have it.
    """
    masks = [F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(max_bits, prints.count())]
    keyed = prints.select("fp", "n", F.posexplode(F.array(*masks)).alias("choice", "value"))
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    hubs = keyed.groupBy("choice", "value").agg(F.max(F.struct("n", "fp"))["fp"].alias("hub"), F.count("*").alias("size"))
    shared = checkpointed(keyed.join(hubs.where("size > 1"), ["choice", "value"]).select("choice", "value", "fp", "hub"))
    spokes = shared.where((F.col("fp") != F.col("hub")) & near("fp", "hub"))
    around = components(checkpointed(spokes.select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()))

    root_of = lambda c, name: around.select(F.col("node").alias(c), F.col("root").alias(name))
    placed = (
        shared.join(root_of("fp", "root"), "fp", "left")
        .join(root_of("hub", "hub_root"), "hub", "left")
        .select("choice", "value", "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root"))
    )
    placed = checkpointed(placed)
    outside = placed.where("root != hub_root").select("choice", "value", F.col("fp").alias("other"), F.col("root").alias("other_root"))
    met = placed.join(outside, ["choice", "value"]).where((F.col("root") != F.col("other_root")) & near("fp", "other"))
    pairs = met.select(F.least("root", "other_root").alias("a"), F.greatest("root", "other_root").alias("b")).distinct()
    joined = components(checkpointed(pairs))

    later = joined.select(F.col("node").alias("root"), F.col("root").alias("last"))
    known = around.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return known.union(joined.join(around, "node", "left_anti"))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits; the
    component id is the least key that links reach.  Rows without words have
    fingerprint 0.  Null keys are never a component's id, and rows that only
    they reach have a null one; repeated rows share a component.
    """
    rows = checkpointed(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("fp")))
    prints = checkpointed(rows.groupBy("fp").agg(F.count("*").alias("n"), F.min("key").alias("first")))
    roots = link(prints, max_bits).withColumnRenamed("node", "fp")
    rooted = checkpointed(prints.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
