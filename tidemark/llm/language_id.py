"""Language identification with unigram pieces summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word can be cut into pieces in many ways; its likelihood in a language is the
sum over all of them, found by the forward algorithm, and a text's is the
product over its words.  Piece probabilities come from expected counts over the
segmentations of labelled words.

Words are runs of letters in lower case; runs over 32 letters are cut there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import row_hash, share_below

START = "▁"
LETTERS = re.compile(r"[^\W\d_]{1,32}")
KEPT_WORDS = 400_000
UNKNOWN = "und"


class Lattice:
    """All ways to cut words into pieces, worked on for many words at once."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        self.single = {p for p in pieces if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            self.automaton.add_word(piece, (len(piece), number))
        self.automaton.make_automaton()

    def arcs(self, words: list[str]) -> np.ndarray:
        """Rows ``word, start, end, piece``, by end and then word."""
        rows = []
        for at, word in enumerate(words):
            marked = START + word
            rows += [(at, end + 1 - size, end + 1, piece) for end, (size, piece) in self.automaton.iter(marked)]
            rows += [(at, i, i + 1, self.unknown) for i, c in enumerate(marked) if c not in self.single]
        arcs = np.array(rows, np.int64).reshape(-1, 4)
        return arcs[np.lexsort((arcs[:, 0], arcs[:, 2]))]

    @staticmethod
    def forward(arcs: np.ndarray, words: int, chance: np.ndarray) -> np.ndarray:
        """``[word, place, language]``: summed chance of all cuts up to a place."""
        places = int(arcs[:, 2].max(initial=0)) + 1
        sums = np.zeros((words, places, chance.shape[1]))
        sums[:, 0] = 1.0
        bounds = np.searchsorted(arcs[:, 2], np.arange(places + 1))
        for end in range(1, places):
            part = arcs[bounds[end] : bounds[end + 1]]
            if len(part):
                first = np.flatnonzero(np.r_[True, np.diff(part[:, 0]) > 0])
                steps = sums[part[:, 0], part[:, 1]] * chance[part[:, 3]]
                sums[part[first, 0], end] = np.add.reduceat(steps, first)
        return sums

    def likelihoods(self, words: list[str], chance: np.ndarray) -> np.ndarray:
        """Log likelihood of each word in each language."""
        sums = self.forward(self.arcs(words), len(words), chance)
        return np.log(sums[np.arange(len(words)), [len(w) + 1 for w in words]] + 1e-300)

    def expected(self, words: list[str], counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all cuts of counted words of one language."""
        arcs = self.arcs(words)
        ahead = self.forward(arcs, len(words), chance)[:, :, 0]
        sizes = np.array([len(w) + 1 for w in words])
        behind = np.zeros_like(ahead)
        behind[np.arange(len(words)), sizes] = 1.0
        by_start = arcs[np.lexsort((arcs[:, 0], -arcs[:, 1]))]
        for start in range(ahead.shape[1] - 1, -1, -1):
            part = by_start[np.searchsorted(-by_start[:, 1], -start) : np.searchsorted(-by_start[:, 1], -start, "right")]
            if len(part):
                first = np.flatnonzero(np.r_[True, np.diff(part[:, 0]) > 0])
                steps = behind[part[:, 0], part[:, 2]] * chance[part[:, 3], 0]
                behind[part[first, 0], start] += np.add.reduceat(steps, first)
        word, start, end, piece = arcs.T
        uses = ahead[word, start] * chance[piece, 0] * behind[word, end] / ahead[word, sizes[word]]
        return np.bincount(piece, uses * counts[word], len(chance))


@dataclass(frozen=True)
class LanguageModel:
    """``chance[piece, language]`` over ``pieces`` and one unknown character."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray


def train(docs: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang", max_documents: int = 4000, rounds: int = 2) -> LanguageModel:
    """Piece probabilities per language from labelled documents.

    The model is fitted on about ``max_documents`` of each language, chosen by a
    hash of the row, and on all where there are fewer.  So rare languages are
    learned too.  Documents without text or label are left out.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), row_hash(docs).alias("row")).where("text is not null and lang is not null")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("documents"))  # a row for each language
    sample = docs.join(F.broadcast(sizes), "lang").where(share_below("row", max_documents, F.col("documents")))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,32}"), F.lit(0))
    words = sample.select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").count().cache()
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    size = len(pieces) + 1
    chance = np.full((size, max(1, len(languages))), 1.0 / size)
    for _ in range(rounds if languages else 0):
        given = words.sparkSession.sparkContext.broadcast((pieces, languages, chance))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, languages, chance = given.value
            lattice, total = Lattice(pieces), np.zeros_like(chance)
            for batch in batches:
                langs, words = np.array(batch["lang"].to_pylist()), np.array(batch["word"].to_pylist(), object)
                counts = batch["count"].to_numpy()
                for k, name in enumerate(languages):
                    own = langs == name
                    if own.any():
                        total[:, k] += lattice.expected(list(words[own]), counts[own], chance[:, k : k + 1])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "uses"])

        uses = words.mapInArrow(count, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses"))
        rows = uses.toPandas()  # at most one row for each piece and language
        chance = np.full_like(chance, 0.01)
        chance[rows["piece"], rows["lang"]] += rows["uses"]
        chance /= chance.sum(axis=0)
    words.unpersist()
    return LanguageModel(languages, pieces, chance)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct ``lang, score`` of each text: the likeliest language and its posterior.

    Texts that are null or have no letter, and all texts if the model knows no
    language, give ``und`` with score 0.
    """
    given = docs.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = given.value
        lattice = Lattice(model.pieces)
        rows: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for texts in batches:
            found = [LETTERS.findall((t or "").lower()) for t in texts.to_pylist()]
            if len(rows) > KEPT_WORDS:
                rows, table = {}, table[:0]
            new = list({w for words in found for w in words if w not in rows})
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            parts = [lattice.likelihoods(new[i : i + 20_000], model.chance) for i in range(0, len(new), 20_000)]
            table = np.concatenate([table, *parts])
            names, scores = [], []
            for words in found:
                if not words:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = table[list(map(rows.__getitem__, words))].sum(axis=0)
                chances = np.exp(total - total.max())
                names.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max() / chances.sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    udf = F.arrow_udf(best, "struct<lang string, score double>", F.ArrowUDFType.SCALAR_ITER)
    return F.when(F.col(text).rlike(r"\p{L}"), udf(text)).otherwise(none)
