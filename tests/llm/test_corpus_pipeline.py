"""The whole pipeline on small tables with nulls, repeated rows and no rows.

All texts, labels and credentials are made up for the test.
"""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(MODEL), reason="TOKENIZER_DIR has no SentencePiece model")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ri", "ho", "ga", "mu", "sto", "ble") for b in ("ver", "use", "rden", "sic", "ne", "wer", "lta", "pir")]


def write(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, workdir):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=60)) + (" vilefool" if i % 5 == 0 else "") for i in range(200)]
    texts[1] += f' and token = "{draw.getrandbits(160):040x}" too'
    documents = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    documents += [(500, texts[2], "en", "a", 1), documents[3], (501, None, None, None, None), (None, texts[4], "en", "a", 1), (502, "", "en", "b", 0)]
    write(spark, workdir, documents, [(i, 1, int(i % 5 == 0)) for i in range(150)])
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
        kept[name] = docs.collect()
        assert name == "pieces" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = lambda name: sorted(r.doc_id for r in kept[name] if r.doc_id is not None)
    clean = [i for i in range(200) if i % 5]
    assert ids("toxicity") == sorted([*clean, 3, 500, 501, 502])
    # 500 repeats document 2, 3 stands twice, 502 is as empty as 501, and a row without an id comes before document 4.
    assert ids("near_duplicates") == [*(i for i in clean if i != 4), 501] and len(kept["near_duplicates"]) == len(clean) + 1
    assert [r.text.count("[REDACTED]") for r in kept["secrets"] if r.doc_id == 1] == [1]
    assert set(ids("mixing")) <= set(ids("secrets")) and len(kept["mixing"]) > len(kept["secrets"])
    assert len(kept["pieces"]) == len(kept["mixing"]) and all(r.exact and r.ids[0] == 1 for r in kept["pieces"])


def test_empty_tables_give_nothing(spark, workdir):
    write(spark, workdir, [], [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
