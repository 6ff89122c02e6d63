"""Shared lines, moved middles and repaired conversations against brute force.

All texts and chat turns are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tidemark.llm import conversation_repair, line_dedup, middle_filling

SPACES = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def without_common_lines(docs, min_chars=20, min_documents=3):
    """Brute force over ``(id, text)``; ids may repeat or be missing."""
    order = lambda doc: (doc is not None, doc or 0)
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(SPACES)), set()).add(doc)
    common = {k: max(d, key=order) for k, d in holders.items() if len(k) >= min_chars and len(d) >= min_documents}
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if common.get(lower(x.strip(SPACES)), doc) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 7])
def test_common_lines_stay_in_the_last_document(spark, batches):
    draw = random.Random(12)
    shared = [f"This line is shared by documents {i} éü" for i in range(8)] + ["short one", "", "  ", "Exactly twenty chars"]
    docs = []
    for doc in range(150):
        lines = [draw.choice([draw.choice(shared), f"\t{draw.choice(shared).upper()} \r", f"a line that is found only in document {doc} {draw.random()}"]) for _ in range(draw.randint(0, 9))]
        docs.append((doc, "\n".join(lines)))
    docs += [(None, shared[0]), (None, None), docs[3], (7, f"{shared[1]}\n{shared[1]}"), (900, None), (901, "\n\n")]
    frame = spark.createDataFrame([(d, t, 5, "x") for d, t in docs], "doc_id long, text string, n_lines int, _places string")
    got = line_dedup.drop_common_lines(frame, batches=batches)
    assert got.columns == ["doc_id", "text", "_places", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == without_common_lines(docs)
    assert line_dedup.drop_common_lines(frame.limit(0), batches=batches).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_full_levels_of_runs_are_merged(spark, workdir):
    runs = line_dedup.LineRuns(spark, workdir, most=2)
    for start in range(0, 70, 10):
        batch = spark.range(start, start + 15).selectExpr("id AS hash", "-id AS more", "id AS doc")
        new = runs.add(runs.unseen(batch))
        assert new.count() == (15 if start == 0 else 10)
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert runs.unseen(spark.range(0, 80).selectExpr("id AS hash", "-id AS more")).count() == 5
    runs.close()


def test_ranks_of_all_classes():
    classes = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    places = np.arange(1001)
    matrix = middle_filling.WaveletMatrix(classes)
    for kind in range(4):
        assert (matrix.rank(kind, places) == np.concatenate([[0], np.cumsum(classes == kind)])).all()


def test_middles_move_and_come_back(spark, monkeypatch):
    monkeypatch.setattr(middle_filling, "BYTES_AT_ONCE", 200)
    draw = random.Random(5)
    parts = ["a", "é", "漢", "😀", " ", "\n", "word", "<", "S>", "<S>", "\x00"]
    texts = [None, "", "x", "<M>", "long " * 300] + ["".join(draw.choices(parts, [9, 9, 9, 9, 9, 9, 9, 3, 3, 0.3, 2], k=draw.randint(1, 40))) for _ in range(200)]
    frame = spark.createDataFrame([(i or None, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    made = middle_filling.rearrange(frame)
    rows = made.withColumn("restored", middle_filling.restore("output", "form")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id or 0] or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = text[:a], text[a:b], text[b:]
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        cuts = (None, None) if form == "plain" else (len(p), len(m))
        assert (r.n, r.form, r.output, r.restored, r.prefix_units, r.middle_units) == (len(text), form, output, text, *cuts)
    assert middle_filling.rearrange(frame.limit(0)).count() == 0


def test_middles_of_whole_words(spark):
    texts = [" one two  three\nfour"] * 40
    rows = middle_filling.rearrange(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), unit="words", plain_percent=0, suffix_first_percent=0).collect()
    for r in rows:
        prefix, middle = re.fullmatch("<P>(.*)<S>.*<M>(.*)", r.output, re.S).groups()
        assert (r.n, r.prefix_units, r.middle_units) == (4, len(prefix.split()), len(middle.split()))
        assert not middle or middle[0] not in SPACES or not prefix


def best_edits(rows):
    """Cost, letters and result of every sound set of edits, the least of all."""
    found = []
    options = []
    for role, text, gone, short in rows:
        own = [("D", 3, None)]
        if not gone:
            own += [("K", short, (role, text)), *[("R", 2 + short, (r, text)) for r in ("user", "assistant")]]
        options.append(own)
    inserts = [()] + [c for n in (1, 2) for c in itertools.product(("user", "assistant"), repeat=n)]
    for chosen in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost, letters, out = 0, "", []
            for i, extra in enumerate(added):
                cost, letters, out = cost + 2 * len(extra), letters + "I" * len(extra), out + [(r, "") for r in extra]
                if i < len(rows):
                    letter, price, row = chosen[i]
                    cost, letters, out = cost + price, letters + letter, out + ([row] if row else [])
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
                found.append((cost, letters, out))
    return min(found)


def test_conversations_get_the_cheapest_edits(spark):
    draw = random.Random(3)
    rows, wanted = [], {}
    for conv in range(24):
        own = []
        for turn in range(draw.randint(1, 3)):
            own.append((conv, turn * draw.choice([1, 1, 2]) or None, draw.choice(["user", "user", "assistant", "assistant", "system", None, "tool"]), draw.choice(["Fine.", "Well?", "cut sho", " ", None, "a.\n"])))
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
        seen, marked, counts = set(), [], [0, 0, 0]
        for _, _, role, text in own:
            role, text = role or " ", text or " "
            fault = 0 if not text.strip(SPACES) else 1 if (role, text) in seen else 2 if text.strip(SPACES)[-1] not in ".!?" else 3
            seen.add((role, text))
            if fault < 3:
                counts[fault] += 1
            marked.append((role, text, fault < 2, fault == 2))
        turns = {r[1] for r in own} - {None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, out = best_edits(marked)
        wanted[conv] = (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out
        rows += own
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: tuple(r)[1:] for r in conversation_repair.reports(frame).collect()} == {c: w[0] for c, w in wanted.items()}
    got = {}
    for r in conversation_repair.repaired(frame).orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: w[1] for c, w in wanted.items() if w[1]}
    assert conversation_repair.reports(frame.limit(0)).count() == 0


def test_blocks_give_the_edits_of_the_whole(monkeypatch):
    draw = random.Random(8)
    rows = [bytes(draw.choice([0, 1, 2, 2, 3, 3, 6, 7, 10, 11]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    whole = [conversation_repair.cheapest_edits(r) for r in rows]
    monkeypatch.setattr(conversation_repair, "BLOCK", 3)
    assert [conversation_repair.cheapest_edits(r) for r in rows] == whole
