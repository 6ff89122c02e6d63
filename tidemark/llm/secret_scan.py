"""Secret scanning with a random forest that removes false positives.

A pattern first finds candidates: long runs of letters, digits and the signs of
encoded keys, and values of any length given to a credential's name.  Runs joined
by dots are one candidate.  Most are harmless: long words, numbers, checksums, placeholders.
Each candidate is described by its length, how its characters follow each other,
how much of it dictionary words cover, and the words beside it and in the path
of its text.  A forest trained on labelled findings then tells which are secret;
nothing else decides.  Until findings were reviewed, it learns from the examples of
:mod:`tidemark.llm.secret_examples`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name, share_below
from tidemark.llm.secret_examples import Examples

# A run may end with "=" as padding; elsewhere "=" parts a name from its value.
RUN = r"[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+(?:=++(?![\"']?\w))?+(?!\w)"
LONG = 16  # characters of a candidate that no credential's name stands before
CANDIDATE = re.compile(rf"(?:(?<=[=:])\s*[\"']?|(?<![\w+/-])(?=[\w+/.=-]{{{LONG}}}))({RUN})")
NEAR = 40  # characters before and after a candidate that are looked at
REDACTED = "[REDACTED]"

# Words that name a credential, stand by harmless opaque strings, or mark samples.
CREDENTIAL = re.compile(r"token|secret(?!ar)|passw(?:or)?d|passwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth(?!or(?!i[sz]))", re.I)
HARMLESS = re.compile(r"sha\d*|md5|checksum|digest|commit|uuid|hash|isbn|iban|phone|version", re.I)
SAMPLE = re.compile(r"example|sample|dummy|placeholder|test|fixture|mock|docs?\b|changeme|xxxx", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
NAMED = re.compile(rf"(?:{CREDENTIAL.pattern})[\w-]*[\"']?\s*[=:]\s*[\"']?$", re.I)
FOLLOWS = re.compile(rf"(?:{CREDENTIAL.pattern})[\w-]*(?:\s+is)?\s+$", re.I)

FEATURES = (
    "length",
    "entropy",
    "class_changes",
    "letter_pairs",
    "digits",
    "upper",
    "signs",
    "covered",
    "assigned",
    "named",
    "follows",
    "credential_near",
    "harmless_near",
    "sample_near",
    "sample_value",
    "sample_path",
)


@dataclass(frozen=True)
class Dictionary:
    """Words of three letters or more and how often letters follow each other in them."""

    words: list[str]

    def finder(self) -> tuple[ahocorasick.Automaton, Counter, Counter]:
        automaton, pairs, firsts = ahocorasick.Automaton(), Counter(), Counter()
        for word in {w.lower() for w in self.words if len(w) > 2 and w.isascii() and w.isalpha()} or {"the"}:
            automaton.add_word(word, len(word))
            pairs.update(zip(word, word[1:]))
            firsts.update(word[:-1])
        automaton.make_automaton()
        return automaton, pairs, firsts


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each candidate."""
    for match in CANDIDATE.finditer(text):
        start, end = match.span(1)
        if end - start >= LONG or NAMED.search(text, max(0, start - NEAR), start):
            yield start, end


def kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def describe(value: str, before: str, after: str, path: str, finder: tuple) -> list[float]:
    """The numbers of :data:`FEATURES` for one candidate."""
    automaton, pairs, firsts = finder
    low, size = value.lower(), len(value)
    kinds = list(map(kind, value))
    follow = [log2((pairs[p] + 0.1) / (firsts[p[0]] + 3.6)) for p in zip(low, low[1:])]
    covered = bytearray(size)
    for end, length in automaton.iter(low):
        covered[end + 1 - length : end + 1] = b"\1" * length
    return [
        float(size),
        -sum(n / size * log2(n / size) for n in Counter(value).values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, size - 1),
        sum(follow) / max(1, len(follow)),
        kinds.count(0) / size,
        kinds.count(2) / size,
        kinds.count(3) / size,
        sum(covered) / size,
        float(bool(ASSIGNED.search(before))),
        float(bool(NAMED.search(before))),
        float(bool(FOLLOWS.search(before))),
        float(bool(CREDENTIAL.search(before))),
        float(bool(HARMLESS.search(before))),
        float(bool(SAMPLE.search(before) or SAMPLE.search(after))),
        float(bool(SAMPLE.search(value))),
        float(bool(SAMPLE.search(path))),
    ]


def findings(docs: DataFrame, dictionary: Dictionary, text: str = "text", path: str | None = None) -> DataFrame:
    """A row for each candidate: the document's columns without the text, then
    ``start, length, named`` and ``features``.

    ``named`` is true where a credential's name is given the value directly and
    the value mixes letters and digits.  Null texts have no candidates.
    Columns of ``docs`` with these names are replaced.
    """
    given = docs.sparkSession.sparkContext.broadcast(dictionary)
    item = "struct<start int, length int, named boolean, features array<double>>"

    @F.arrow_udf(f"array<{item}>")
    def found(texts: pa.Array, paths: pa.Array) -> pa.Array:
        finder, rows = given.value.finder(), []
        for text, where in zip(texts.to_pylist(), paths.to_pylist()):
            row = []
            for start, end in candidates(text or ""):
                value = text[start:end]
                before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
                mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
                row.append(
                    {
                        "start": start,
                        "length": end - start,
                        "named": mixed and bool(NAMED.search(before)),
                        "features": describe(value, before, after, where or "", finder),
                    }
                )
            rows.append(row)
        fields = [("start", pa.int32()), ("length", pa.int32()), ("named", pa.bool_()), ("features", pa.list_(pa.float64()))]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    where = F.col(path).cast("string") if path else F.lit("")
    column = free_name(docs, "_found")
    rows = docs.withColumn(column, F.explode(found(F.col(text), where))).drop(text, "start", "length", "named", "features")
    return rows.select("*", f"{column}.*").drop(column)


def train(labelled: DataFrame, label: str = "secret", max_findings: int = 50_000, trees: int = 40, depth: int = 10) -> RandomForestClassificationModel | None:
    """A forest over ``labelled(features, label)``; none if a class is missing.

    At most about ``max_findings`` of each class are used, chosen by a hash.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), "features")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    pick = F.when(F.col("label") == 1, share_below("features", max_findings, counts[1.0])).otherwise(share_below("features", max_findings, counts[0.0]))
    weight = F.when(F.col("label") == 1, 1 / min(max_findings, counts[1.0])).otherwise(1 / min(max_findings, counts[0.0]))
    rows = rows.where(pick).select("label", array_to_vector("features").alias("vector"), (weight * min(max_findings, *counts.values())).alias("weight"))
    return RandomForestClassifier(featuresCol="vector", weightCol="weight", numTrees=trees, maxDepth=depth, seed=3).fit(rows)


def classify(rows: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Adds ``score``, the chance that a finding is secret, and ``secret``.

    Columns of ``rows`` with these names are replaced; all others stay.
    """
    vector, raw, chance, told = (free_name(rows, n) for n in ("_vector", "_raw", "_chance", "_told"))
    model = model.copy().setFeaturesCol(vector).setRawPredictionCol(raw).setProbabilityCol(chance).setPredictionCol(told)
    scored = model.transform(rows.withColumn(vector, array_to_vector("features"))).withColumn("score", vector_to_array(chance)[1])
    return scored.drop(vector, raw, chance, told).withColumn("secret", F.col("score") >= 0.5)


def example_findings(spark: SparkSession, dictionary: Dictionary, each: int = 600) -> DataFrame:
    """Findings in made-up texts with ``secret`` as label, ``each`` for every rule."""
    texts = spark.createDataFrame(list(Examples(dictionary.words).texts(each)), "text string, path string, secret_at int")
    return findings(texts, dictionary, path="path").withColumn("secret", F.col("start") == F.col("secret_at"))


def scan(docs: DataFrame, dictionary: Dictionary, text: str = "text", path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with their scores.

    ``labelled`` holds reviewed findings with ``features`` and ``secret``.  Where
    there are none, or only secret or only harmless ones, made-up examples serve.
    """
    model = train(labelled) if labelled is not None else None
    model = model or train(example_findings(docs.sparkSession, dictionary))
    return classify(findings(docs, dictionary, text, path), model)


def redact(docs: DataFrame, dictionary: Dictionary, text: str = "text", path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other texts stay as they are.

    Findings are matched to texts by a hash and the length of the text, so
    documents need no key, and equal texts are treated alike.
    """
    key, size, cuts = (free_name(docs, n) for n in ("_text_hash", "_text_size", "_cuts"))
    marked = docs.withColumns({key: F.xxhash64(text), size: F.length(text)})
    source = marked.select(key, size, F.col(text).alias("text"), (F.col(path) if path else F.lit("")).alias("path"))
    secrets = scan(source, dictionary, path="path", labelled=labelled).where("secret").select(key, size, F.struct("start", "length").alias("cut")).distinct()
    secrets = secrets.groupBy(key, size).agg(F.sort_array(F.collect_list("cut")).alias(cuts))
    joined = marked.join(secrets, [key, size], "left")

    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        clean = []
        for text, places in zip(texts.to_pylist(), cuts.to_pylist()):
            for place in reversed(places or []):
                text = text[: place["start"]] + REDACTED + text[place["start"] + place["length"] :]
            clean.append(text)
        return pa.array(clean, pa.string())

    cleaned = F.when(F.col(cuts).isNotNull(), without(F.col(text), F.col(cuts))).otherwise(F.col(text))
    return joined.withColumn(text, cleaned).select([F.col(f"`{c}`") for c in docs.columns])
