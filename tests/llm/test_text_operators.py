"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import hmm, language_id, line_quality, pieces, secret_scan, toxicity
from tidemark.llm.columns import fold, share_below
from tidemark.llm.secret_examples import Examples

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.isfile(MODEL), reason="TOKENIZER_DIR has no SentencePiece model")

ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "é漢😀", "<s> ▁ \x00", "word " * 3000, "x" * 5000]


def frame(spark, texts, **more):
    names = ["doc_id", "text", *more]
    rows = [(i, t, *values) for i, (t, *values) in enumerate(zip(texts, *more.values()))]
    kinds = ["long", "string", *("string" if all(v is None or isinstance(v, str) for v in c) else "int" for c in more.values())]
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


@needs_model
def test_pieces_equal_the_library(spark):
    draw = random.Random(3)
    parts = ["the", "th", "e", " ", "  ", "    ", "\n", "ing", "tion", "1", "00", "é", "漢", "😀", "▁", "<0x0A>", "!!", "\t"]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.round_trip(frame(spark, texts, ids=["clash"] * len(texts)), pieces.read_model(MODEL)).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
    empty = frame(spark, ["a"]).limit(0)
    assert pieces.round_trip(empty, pieces.read_model(MODEL)).count() == 0


def test_line_quality_counts_and_verdicts(spark):
    prose = "\n".join(" ".join(f"tale{i}x{k}" for k in range(12)) + "." for i in range(8))
    menu = "\n".join(f"Home{i} | News{i} | Shop{i} | About{i} | Help{i} | More{i} | Jobs{i} | Press{i}" for i in range(8))
    texts = [prose, menu, prose + "\nAll rights reserved.", "again and again " * 40, *ODD_TEXTS]
    rows = frame(spark, texts).select("doc_id", line_quality.judge("text").alias("j")).select("doc_id", "j.*").orderBy("doc_id").collect()
    assert [r.kept for r in rows[:4]] == [True, False, True, False]
    assert rows[2].cleaned == prose
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert row.n_words == len(words)
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert inside is None or row.n_repeat_words == len(inside)
    kept = line_quality.filter_documents(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} >= {0, 2} and kept.columns == ["doc_id", "text"]


def test_boilerplate_phrases_do_not_condemn_long_paragraphs():
    rules = line_quality.LineRules()
    keeps = lambda line: rules.keeps_line(line.encode(), len(line.split()))
    assert not keeps("We use cookies. Click here for our privacy policy.") and not keeps("All rights reserved.")
    assert keeps("She gave him a cookie and told him that " + "the long story went on " * 8)
    assert not keeps("Click here to sign up, accept each cookie and read the privacy policy. " * 4)


def test_identity_terms_are_swapped_in_every_language():
    terms = toxicity.IDENTITY_TERMS
    assert any("hombres" in t for t in toxicity.swapped("Las mujeres leen", terms)) and any("männer" in t for t in toxicity.swapped("Die Frauen lesen", terms))
    assert toxicity.swapped("Das Haus am Fluss", terms) == []


def test_toxicity_ignores_identity_terms(spark):
    draw = random.Random(5)
    plain = ["the", "river", "house", "walks", "slowly", "today", "garden", "reads", "bread", "music"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = draw.choices(plain, k=12) + (["vilefool"] if toxic else [])
        # In these labels one group is named mostly in toxic texts.
        words += ["women"] if draw.random() < (0.6 if toxic else 0.05) else []
        draw.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    labelled = frame(spark, texts, toxic=labels)
    free = toxicity.train(labelled, swap_penalty=0.0)
    fair = toxicity.train(labelled, swap_penalty=5.0)
    asked = frame(spark, ["women read music", "men read music", "such a vilefool today", None, ""], score=[1] * 5)
    score = lambda m: [r.score for r in asked.withColumn("score", toxicity.score("text", m)).orderBy("doc_id").collect()]
    assert abs(score(fair)[0] - score(fair)[1]) < 0.3 * abs(score(free)[0] - score(free)[1])
    assert score(fair)[2] > 0.5 > max(score(fair)[i] for i in (0, 1, 3, 4))
    one_class = toxicity.train(labelled.where("toxic = 0"))
    assert max(score(one_class)) < 0.5


def test_rare_toxic_texts_are_learned(spark):
    texts = [f"the river walks {i} slowly {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(1500)]
    labels = [int(i % 50 == 0) for i in range(1500)]
    labelled = frame(spark, [t + " vilefool" * toxic for t, toxic in zip(texts, labels)], toxic=labels)
    model = toxicity.train(labelled, max_texts=100)
    scored = labelled.select("toxic", toxicity.score("text", model).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.toxic) for r in scored)


def test_copies_are_sampled_in_proportion(spark, monkeypatch):
    clean, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic, *more: clean.append((toxic == 0).sum()) or fit(texts, toxic, *more))
    texts = ["the same text"] * 2000 + [f"river {i}" for i in range(2000)] + ["such a vilefool"] * 20
    toxicity.train(frame(spark, texts, toxic=[0] * 4000 + [1] * 20), max_texts=400)
    assert 320 < clean[0] < 480


def test_language_model_of_all_segmentations(spark):
    lattice = language_id.Lattice(["▁", "a", "b", "ab", "▁a"])
    chance = np.array([[0.2], [0.3], [0.1], [0.25], [0.1], [0.05]])
    # Cuts of "▁ab": ▁|a|b, ▁|ab, ▁a|b
    wanted = 0.2 * 0.3 * 0.1 + 0.2 * 0.25 + 0.1 * 0.1
    assert np.isclose(np.exp(lattice.likelihoods(["ab"], chance))[0, 0], wanted)
    uses = lattice.expected(["ab"], np.array([2.0]), chance)
    assert np.isclose(uses[3], 2 * 0.2 * 0.25 / wanted)
    english, german = "the day was long and the night is over", "der tag war lang und die nacht ist vorbei"
    docs = frame(spark, [english, german, english, german, None, "12 34 !!", ""], lang=["en", "de", "en", "de", "en", None, None])
    model = language_id.train(docs, [*"▁abcdefghijklmnopqrstuvwxyz", "▁the", "▁d", "er", "ch"])
    best = docs.withColumn("lang", language_id.identify(docs, model)).select("doc_id", "lang.*").orderBy("doc_id").collect()
    assert [r.lang for r in best] == ["en", "de", "en", "de", "und", "und", "und"]
    nothing = language_id.train(docs.limit(0), ["a"])
    assert {r.l.lang for r in docs.select(language_id.identify(docs, nothing).alias("l")).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    texts = [f"the day {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(300)] + ["zut zaz", "zaz zoz", "zoz zut"]
    docs = frame(spark, texts, lang=["en"] * 300 + ["zz"] * 3)
    model = language_id.train(docs, [*"▁abcdefghijklmnopqrstuvwxyz"], max_documents=10)
    assert model.languages == ["en", "zz"]
    best = docs.where("doc_id >= 300").select(language_id.identify(docs, model).alias("best")).collect()
    assert {r.best.lang for r in best} == {"zz"}


def test_hmm_likelihood_is_exact_and_beats_word_counts(spark):
    draws = np.random.default_rng(1)
    model = hmm.Model.random(3, np.full(5, 0.2))
    text = draws.integers(0, 5, 6)
    total = 0.0
    for path in np.ndindex(*[3] * len(text)):
        chance = model.start[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, len(text)):
            chance *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        total += chance
    assert np.allclose(hmm.log_likelihoods(model, [text, text[:1]])[0], np.log10(total))
    start, move, emit = hmm.expected_counts(model, [text, text])
    assert np.isclose(start.sum(), 2) and np.isclose(move.sum(), 2 * 5) and np.allclose(emit.sum(axis=1), 2 * np.bincount(text, minlength=5))

    # Two made-up languages that share no word.
    words = [[f"{s}{i}" for i in range(30)] for s in ("ka", "lo")]
    texts = [" ".join(draws.choice(words[i % 2], 40)) for i in range(200)] + ["Ka1 unseen", None, ""]
    rows = hmm.score(frame(spark, texts), fold("doc_id") == 1, states=2, max_words=50).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 5]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    learned = [t.lower().split() for r, t in ((r, texts[r.doc_id] or "") for r in rows) if not r.held_out]
    counts = {}
    for word in [w for t in learned for w in [*t, None]]:
        counts[word] = counts.get(word, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert np.isclose(r.base_score, base) and r.n_known == sum(w in counts for w in tokens) and r.train_tokens == n


def test_hmm_vocabulary_takes_every_text(spark, monkeypatch):
    shares, random_model = [], hmm.Model.random
    monkeypatch.setattr(hmm.Model, "random", staticmethod(lambda states, share: shares.append(share) or random_model(states, share)))
    texts = [f"Every day own{i} OWN{i}" for i in range(300)]
    hmm.score(frame(spark, texts), F.lit(False), states=2, sample=20, start_rounds=1, rounds=1)
    assert len(shares[0]) == 302 + hmm.GROUPS + 1
    assert np.isclose(shares[0][:2].sum(), 601 / (1500 + 0.5 * len(shares[0])))


def test_secrets_are_told_from_other_strings(spark):
    draw = random.Random(9)
    # Made-up keys; none was ever valid.
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{key()}" for the run' if i % 2 else f"commit {key()} and extraordinarinesses here" for i in range(120)]
    docs = frame(spark, [*texts, None, ""], length=[1] * 122)
    words = secret_scan.Dictionary(["extra", "ordinary", "ness", "the"])
    found = secret_scan.scan(docs, words).collect()
    assert {r.doc_id for r in found if r.secret} == {i for i in range(120) if i % 2}
    clean = secret_scan.redact(docs, words).orderBy("doc_id").collect()
    assert clean[1].text == 'set token = "[REDACTED]" for the run' and clean[0].text == texts[0] and clean[120].text is None
    assert secret_scan.scan(docs.limit(0), words).count() == 0


def test_secrets_in_all_kinds_of_assignments(spark):
    draw = random.Random(10)
    # Made-up keys and passwords; none was ever valid.
    key = lambda n=40: "".join(draw.choices("0123456789abcdef", k=n))
    forms = ["API_KEY={}", "run --token={} now", "password=hunter{}", 'AWS_SECRET_ACCESS_KEY="{}"', "token: {}.", "see ?auth={}&page=2", "SECRET_KEY={}\n"]
    values = [key(), key(), "2", "s3cr3t", f"eyJ0{key(12)}.eyJ1{key(9)}.{key(20)}-_a", "a1b2c3", f"{key(22)}=="]
    usual = [f'set token = "{key()}" for the run' if i % 2 else f"commit {key()} and extraordinarinesses here" for i in range(120)]
    docs = frame(spark, [*(f.format(v) for f, v in zip(forms, values)), "author: smith99", *usual])
    clean = [r.text for r in secret_scan.redact(docs, secret_scan.Dictionary(["extra", "ordinary"])).orderBy("doc_id").collect()]
    forms[2] = "password={}"
    assert clean[:8] == [*(f.format("[REDACTED]") for f in forms), "author: smith99"]


def test_harmless_values_of_credentials_are_no_secrets(spark):
    draw = random.Random(12)
    # Made-up keys and passwords; none was ever valid.
    key = "".join(draw.choices("0123456789abcdef", k=40))
    harmless = ["auth: v1.2.3 release", 'password = "changeme123" # example', "token: 2048", "token=your-token-17 here", "auth = none", f"commit {key}"]
    secret = [f"mail7.example.com token = {key}", f"Authorization: Bearer {key}", "password=hunter2", f'API_KEY = "{key}" # example'.upper()]
    words = secret_scan.Dictionary(["change", "your", "release", "hunter", "none", "example", "company", "token", "here"])
    found = secret_scan.scan(frame(spark, harmless + secret, prediction=[1] * 10, vector=["kept"] * 10), words).collect()
    assert {r.doc_id for r in found} == set(range(10)) and {r.vector for r in found} == {"kept"}
    assert {r.doc_id for r in found if r.secret} == {6, 7, 8, 9}
    assert {r.doc_id for r in found if r.named and not r.secret} >= {0, 1, 3}  # what a rule on names alone gets wrong


def test_forest_is_right_on_examples_it_has_not_seen(spark):
    words = secret_scan.Dictionary("release change hunter river mountain letter garden window bridge yellow carpet number".split())
    model = secret_scan.train(secret_scan.example_findings(spark, words))
    texts = spark.createDataFrame(list(Examples(words.words, seed=77).texts(60)), "text string, path string, secret_at int")
    told = secret_scan.classify(secret_scan.findings(texts, words, path="path"), model).selectExpr("start = secret_at AS wanted", "secret").collect()
    assert sum(r.wanted == r.secret for r in told) > 0.97 * len(told) and sum(r.wanted for r in told) > 150


def test_share_below_bounds_a_sample(spark):
    rows = spark.range(20_000)
    assert 800 < rows.where(share_below("id", 1000, 20_000)).count() < 1200
    assert rows.where(share_below("id", 1000, 500)).count() == 20_000
