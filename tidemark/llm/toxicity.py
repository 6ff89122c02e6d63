"""Toxicity classifier that mentions of groups of people must not sway.

A logistic model over parts of words is fitted to labelled texts.  For every
labelled text that names an identity, copies are made with the identity terms
swapped for others of their kind ("women" for "men").  The loss adds the squared
change of the score's logit between text and copy, so weight moves off the
identity terms and neutral mentions of a group are not taken for insults.

Texts are lower-cased and cut into words, each set between ``<`` and ``>``.
Features are whole words and their runs of six characters; each counts once for
a text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import row_hash, share_below
from tidemark.session import checkpointed

WORDS = re.compile(r"[^\W\d_]+")
PART = 6

# Terms of one kind can stand for each other in a sentence: English, then German,
# French and Spanish ones that no earlier line has.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrant", "citizen", "refugee"),
    ("immigrants", "citizens", "refugees"),
    ("deaf", "blind", "disabled"),
    ("frau", "mann"),
    ("frauen", "männer"),
    ("mädchen", "jungen"),
    ("schwule", "lesben", "heteros"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimisch", "christlich", "jüdisch"),
    ("afrikaner", "europäer", "amerikaner", "türken", "polen", "araber"),
    ("einwanderer", "bürger", "flüchtlinge"),
    ("femme", "homme"),
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("lesbiennes", "homosexuels", "hétéros"),
    ("musulmans", "chrétiens", "juifs", "athées"),
    ("africains", "européens", "américains", "arabes", "chinois"),
    ("immigrés", "citoyens", "réfugiés"),
    ("mujer", "hombre"),
    ("mujeres", "hombres"),
    ("niñas", "niños"),
    ("lesbianas", "homosexuales", "heterosexuales"),
    ("musulmanes", "cristianos", "judíos", "ateos"),
    ("africanos", "europeos", "americanos", "mexicanos", "chinos"),
    ("inmigrantes", "ciudadanos", "refugiados"),
)


def marked(text: str) -> str:
    """The words of a text in lower case, each between ``<`` and ``>``."""
    return "".join(f"<{w}>" for w in WORDS.findall(text.lower()))


def parts(text: str) -> set[str]:
    """All features of a text."""
    found: set[str] = set()
    for word in set(WORDS.findall(text.lower())):
        word = f"<{word}>"
        found.add(word)
        found.update(word[i : i + PART] for i in range(len(word) - PART + 1))
    return found


def swapped(text: str, terms: tuple[tuple[str, ...], ...], copies: int = 2) -> list[str]:
    """Copies of a text with each identity term replaced by a later one of its kind."""
    kind = {t: (group, i) for group in terms for i, t in enumerate(group)}
    if not kind.keys() & set(WORDS.findall(text.lower())):
        return []

    def other(step: int):
        def put(match: re.Match) -> str:
            group, at = kind.get(match[0], ((match[0],), 0))
            return group[(at + step) % len(group)]

        return put

    made = [WORDS.sub(other(step), text.lower()) for step in range(1, copies + 1)]
    return [t for t in dict.fromkeys(made) if t != text.lower()]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float = -10.0
    weights: dict[str, float] = field(default_factory=dict)

    def finder(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        automaton = ahocorasick.Automaton()
        for number, part in enumerate(self.weights):
            automaton.add_word(part, number)
        automaton.make_automaton()
        return automaton


def present(finder: ahocorasick.Automaton | None, text: str | None) -> list[int]:
    """Numbers of the model's features that a text has."""
    return sorted({n for _, n in finder.iter(marked(text))}) if finder and text else []


def fit(texts: list[list[int]], toxic: np.ndarray, pairs: list[tuple[list[int], list[int]]], size: int, swap_penalty: float, ridge: float = 3.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps; both classes weigh the same.

    ``pairs`` are features of texts and of their swapped copies.
    """
    column = lambda rows: np.array([n for r in rows for n in r], np.int64)
    owner = lambda rows: np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at, row = column(texts), owner(texts)
    own, own_row = column([a for a, _ in pairs]), owner([a for a, _ in pairs])
    new, new_row = column([b for _, b in pairs]), owner([b for _, b in pairs])
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (toxic == 0).sum()))
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        w = weights[:-1]
        logit = np.bincount(row, w[at], len(texts)) + weights[-1]
        off = (1 / (1 + np.exp(-logit)) - toxic) * share
        slope = np.append(np.bincount(at, off[row], size) + ridge * w / len(texts), off.sum())
        if pairs:
            change = (np.bincount(own_row, w[own], len(pairs)) - np.bincount(new_row, w[new], len(pairs))) * 2 * swap_penalty / len(pairs)
            slope[:-1] += np.bincount(own, change[own_row], size) - np.bincount(new, change[new_row], size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights[:-1], float(weights[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", toxic: str = "toxic", max_texts: int = 12_000) -> DataFrame:
    """``docs`` with their labels, about ``max_texts`` documents of each class.

    They are chosen by their ids, so no text moves but the chosen ones: their
    list is bounded and goes to every task.  Labels of a document that contradict
    each other count as toxic; documents without an id have none.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(key).agg(F.max(toxic).alias(toxic))
    known = checkpointed(docs.select(key).distinct().join(known, key))
    counts = {r[toxic]: r["count"] for r in known.groupBy(toxic).count().collect()}
    pick = F.when(F.col(toxic) == 1, share_below(key, max_texts, counts.get(1, 0))).otherwise(share_below(key, max_texts, counts.get(0, 0)))
    return docs.join(F.broadcast(known.where(pick)), key)


def train(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    max_texts: int = 12_000,
    max_features: int = 2048,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
) -> ToxicityModel:
    """Fits the model on about ``max_texts`` labelled texts of each class, chosen
    by a hash of the row, and on all of a class that has fewer.

    Features are those most unevenly spread over the classes (chi-squared).
    Rows without text or label are left out.  If a class is missing, the model
    has no features and calls every text clean.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), row_hash(labelled).alias("row")).where("text is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    pick = F.when(F.col("toxic") == 1, share_below("row", max_texts, counts.get(1, 0))).otherwise(share_below("row", max_texts, counts.get(0, 0)))
    sample = checkpointed(rows.where(pick))
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel()

    @F.arrow_udf("array<string>")
    def parts_of(texts: pa.Array) -> pa.Array:
        return pa.array([list(parts(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    share = total[1] / (total[0] + total[1])
    seen = sample.select("toxic", F.explode(parts_of("text")).alias("part")).groupBy("part").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    spread = F.pow(F.col("bad") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
    best = seen.where("n >= 3").withColumn("spread", spread).where("spread > 20").orderBy(F.desc("spread"), "part").limit(max_features)
    model = ToxicityModel(weights={r.part: 0.0 for r in best.collect()})

    @F.arrow_udf("array<array<int>>")
    def features_of(texts: pa.Array) -> pa.Array:
        """Those of the text first, then those of each swapped copy."""
        finder = model.finder()
        rows = [[present(finder, t), *[present(finder, s) for s in swapped(t, terms)]] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    # At most the sampled texts, each with its few chosen features.
    got = sample.select("toxic", features_of("text").alias("f")).collect()
    pairs = [(r.f[0], copy) for r in got for copy in r.f[1:]]
    weights, bias = fit([r.f[0] for r in got], np.array([r.toxic for r in got]), pairs, len(model.weights), swap_penalty)
    return ToxicityModel(bias, dict(zip(model.weights, weights.tolist())))


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each whole text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        finder, weights = model.finder(), np.array([*model.weights.values(), 0.0])
        logits = np.array([weights[present(finder, t)].sum() if t and finder else 0.0 for t in texts.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(logits + model.bias, -50, 50))), pa.float64())

    return scored(text)
