"""Language-model scores from a hidden Markov model over words.

Latent states are trained by Baum-Welch: every partition adds up the expected
transitions and emissions of its texts, and the sums are shuffled by symbol.  A
text's score is its exact likelihood under the model, by the scaled forward
recursion over all of its words.

States emit symbols: the words of a bounded vocabulary, one symbol for each
group of other words with a like ending, and the end of a text.  Within a group
a word's share follows its own count, whatever the state.  So the model stays
small while every word of the corpus is counted, and only the counts of rare
words need a join.

Rare words are keyed by a 64-bit number: 52 bits of a hash and their group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import row_hash, share_below
from tidemark.session import checkpointed

GROUPS = 4096  # of rare words
TOKENS_AT_ONCE = 400_000


@dataclass(frozen=True)
class Symbols:
    """Numbers words: the vocabulary first, then groups of rare words, then the end."""

    words: list[bytes]

    @property
    def end(self) -> int:
        return len(self.words) + GROUPS

    def encode(self, texts: list[bytes | None]) -> Iterator[tuple[bytes, list[int]]]:
        """For each text its symbols as 16-bit numbers and its rare words' keys."""
        number = {w: i for i, w in enumerate(self.words)}
        first = len(self.words)
        for text in texts:
            words = (text or b"").lower().split()
            symbols = [number.get(w, -1) for w in words]
            rare = []
            for at, symbol in enumerate(symbols):
                if symbol < 0:
                    group = zlib.crc32(words[at][-3:]) % GROUPS
                    symbols[at] = first + group
                    rare.append((xxhash.xxh64_intdigest(words[at]) >> 12 << 12 | group) - (1 << 63))
            yield np.array([*symbols, self.end], np.uint16).tobytes(), rare


@dataclass(frozen=True)
class Model:
    """``emit[symbol, state]``; rows of ``move`` and ``start`` sum to 1."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def random(states: int, share: np.ndarray, seed: int = 11) -> Model:
        """States that differ a little at random from the symbols' overall shares."""
        draws = np.random.default_rng(seed)
        emit = share[:, None] * draws.uniform(0.5, 1.5, (len(share), states))
        move = draws.uniform(0.5, 1.5, (states, states)) + 4 * np.eye(states)
        return Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def updated(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, share: np.ndarray, prior: float = 20.0) -> Model:
        """The model that fits expected counts, with a prior of overall shares."""
        emit = emit + prior * share[:, None]
        return Model((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def blocks(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of like length side by side: their places, symbols ``[time, text]``
    and how many of them reach each time.  The longest come first."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    at = 0
    while at < len(order):
        longest = len(texts[order[at]])
        own = order[at : at + max(1, TOKENS_AT_ONCE // longest)]
        table = np.zeros((longest, len(own)), np.int64)
        for column, text in enumerate(own):
            table[: len(texts[text]), column] = texts[text]
        lengths = np.array([len(texts[i]) for i in own])
        yield own, table, np.searchsorted(-lengths, -np.arange(longest), "left")
        at += len(own)


def forward(model: Model, table: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled state chances ``[time, text, state]`` and the scales."""
    longest, many = table.shape
    ahead, scale = np.zeros((longest, many, len(model.start))), np.ones((longest, many))
    before = None
    for time in range(longest):
        n = active[time]
        now = (model.start if before is None else before[:n] @ model.move) * model.emit[table[time, :n]]
        total = now.sum(axis=1)
        now /= total[:, None]
        ahead[time, :n], scale[time, :n], before = now, total, now
    return ahead, scale


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 likelihood of each text's symbols."""
    found = np.zeros(len(texts))
    for own, table, active in blocks(texts):
        found[own] = np.log10(forward(model, table, active)[1]).sum(axis=0)
    return found


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over the texts."""
    start, move, emit = np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit)
    for _, table, active in blocks(texts):
        ahead, scale = forward(model, table, active)
        behind = np.ones(ahead.shape[1:])
        for time in range(len(table) - 1, 0, -1):
            n = active[time]
            arriving = model.emit[table[time, :n]] * behind[:n] / scale[time, :n, None]
            move += ahead[time - 1, :n].T @ arriving
            ahead[time, :n] *= behind[:n]
            behind[:n] = arriving @ model.move.T
        ahead[0] *= behind
        start += ahead[0].sum(axis=0)
        for state in range(len(start)):
            emit[:, state] += np.bincount(table.ravel(), ahead[:, :, state].ravel(), len(emit))
    return start, move * model.move, emit


def unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint16) for b in column.to_pylist()]


def baum_welch(coded: DataFrame, model: Model, share: np.ndarray) -> Model:
    """One round over all texts of ``coded(symbols)``."""
    states = len(model.start)
    given = coded.sparkSession.sparkContext.broadcast(model)
    names = [f"s{i}" for i in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emissions by symbol; after them the moves from each state, and the starts."""
        model = given.value
        total = None
        for batch in batches:
            counts = expected_counts(model, unpack(batch["symbols"]))
            total = counts if total is None else tuple(a + b for a, b in zip(total, counts))
        if total is not None:
            rows = np.vstack([total[2], total[1], total[0]])
            used = np.flatnonzero(rows.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(rows[used, i].astype(np.float32)) for i in range(states))], ["row", *names])

    sums = coded.select("symbols").mapInArrow(count, ", ".join(["row long", *(f"{n} float" for n in names)]))
    sums = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # a row for each symbol and state
    rows = np.zeros((len(model.emit) + states + 1, states))
    rows[sums["row"]] = sums[names]
    given.unpersist()
    return model.updated(rows[-1], rows[-1 - states : -1], rows[: -1 - states], share)


def score(
    docs: DataFrame,
    held_out: Column,
    text: str = "text",
    states: int = 8,
    max_words: int = 60_000,
    sample: int = 1000,
    start_rounds: int = 15,
    rounds: int = 2,
) -> DataFrame:
    """``docs`` without its text, with the text's scores.

    Texts where ``held_out`` is true are scored but not learned from.  Adds
    ``held_out, n_tokens, n_known, train_tokens, base_score`` and ``score``:
    tokens are words and one end, known ones occur in the texts learned from,
    and scores are log10 probabilities, the base one from word counts alone.
    A null text has only its end.  The vocabulary, all counts and the last
    ``rounds`` take every text learned from; only the ``start_rounds`` before
    them, which give the states their first values, take about ``sample``.
    """
    spark = docs.sparkSession
    docs = docs.withColumns({"held_out": F.coalesce(held_out, F.lit(False)), "_text": F.col(text).cast("binary")})
    learned = docs.where("not held_out").select("_text")
    words = learned.select(F.explode(F.split(F.col("_text").cast("string"), r"[\x20\x09-\x0D]+")).alias("w")).where("w != ''").groupBy("w").count()
    letters = "abcdefghijklmnopqrstuvwxyz"
    lower = F.translate("w", letters.upper(), letters).alias("w")
    common = words.groupBy(lower).agg(F.sum("count").alias("n")).select("w", "n").orderBy(F.desc("n"), "w").limit(max_words)
    symbols = Symbols([r.w.encode() for r in common.collect()])
    words_given = spark.sparkContext.broadcast(symbols)

    @F.arrow_udf("struct<symbols binary, rare array<bigint>>")
    def encoded(texts: pa.Array) -> pa.Array:
        rows = list(words_given.value.encode(texts.to_pylist()))
        packed = pa.array([r[0] for r in rows], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["symbols", "rare"])

    coded = docs.withColumn("_coded", encoded("_text")).withColumn("_row", F.monotonically_increasing_id()).drop("_text", text)
    coded = checkpointed(coded.select("*", "_coded.*").drop("_coded"))
    taught = coded.where("not held_out")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for texts in batch["symbols"].to_pylist():
                total += np.bincount(np.frombuffer(texts, np.uint16), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbol", "n"])

    seen = taught.select("symbols").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(symbols.end + 1, np.int64)
    counts[seen["symbol"].astype("int64")] = seen["n"]

    # Rare words: their counts, and the sums of those of a group for its words' shares.
    group = F.col("word").bitwiseAND(F.lit(GROUPS - 1)).alias("grp")
    rare = taught.select(F.explode("rare").alias("word")).groupBy("word").agg(F.count("*").alias("c"))
    rare = checkpointed(rare)
    groups = rare.groupBy(group).agg(F.count("*").alias("words"), F.sum("c").alias("c")).toPandas()
    mass = np.full(GROUPS, 0.5)  # of all words of the group that were never seen
    mass[groups["grp"].astype("int64")] += groups["c"] + 0.5 * groups["words"]

    first, tokens = len(symbols.words), int(counts.sum())
    distinct = int((counts[:first] > 0).sum() + groups["words"].sum() + (counts[-1] > 0))
    share = (counts + 0.5) / (counts + 0.5).sum()
    model = Model.random(states, share)
    few = taught.where(share_below(row_hash(taught.drop("_row", "rare")), sample, docs.count()))
    started = [np.frombuffer(r.symbols, np.uint16) for r in few.select("symbols").collect()]
    for _ in range(start_rounds):
        model = model.updated(*expected_counts(model, started), share)
    for _ in range(rounds):
        model = baum_welch(taught, model, share)

    own = np.log10(counts + 0.5)
    own[first:-1] = 0  # rare words bring their own counts
    shift = np.zeros(len(counts))
    shift[first:-1] = -np.log10(mass)
    known = counts > 0
    known[first:-1] = False
    tables = spark.sparkContext.broadcast((model, own, shift, known))

    @F.arrow_udf("struct<n long, known long, own double, path double>")
    def scored(column: pa.Array) -> pa.Array:
        model, own, shift, known = tables.value
        texts = unpack(column)
        path = log_likelihoods(model, texts) + [shift[t].sum() for t in texts]
        values = [[len(t) for t in texts], [int(known[t].sum()) for t in texts], [own[t].sum() for t in texts], path]
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=["n", "known", "own", "path"])

    uses = coded.select("_row", F.explode("rare").alias("word")).join(rare, "word", "left")
    uses = uses.groupBy("_row").agg(F.count("c").alias("_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("_rare"))
    result = coded.withColumn("_s", scored("symbols")).drop("symbols", "rare").join(uses, "_row", "left")
    rare_sum = F.coalesce("_rare", F.lit(0.0))
    total = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return result.withColumns(
        {
            "n_tokens": F.col("_s.n"),
            "n_known": F.col("_s.known") + F.coalesce("_known", F.lit(0)),
            "train_tokens": F.lit(tokens).cast("long"),
            "base_score": F.col("_s.own") + rare_sum - F.col("_s.n") * total,
            "score": F.col("_s.path") + rare_sum,
        }
    ).drop("_row", "_s", "_known", "_rare")
