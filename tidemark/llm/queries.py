"""The training-data operators applied to whole tables, as ``f(spark, folder)``.

``folder`` holds the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import hmm, language_id, line_dedup, line_quality, middle_filling, mixing, pieces, secret_scan, sharding, simhash, toxicity, vector_search
from tidemark.llm.columns import fold

BPE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_model() -> bytes:
    """The public SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], BPE_MODEL))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", pieces.digests("text", bpe_model()).alias("coded")).select("doc_id", "coded.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_groups(table(spark, folder, "documents"), shingle=4, max_bits=4)


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the line filter's verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = docs.select("doc_id", line_quality.judge("text", cleaned=False).alias("judged"))
    return judged.select("doc_id", *[f"judged.{name}" for name in line_quality.FIELDS if name != "cleaned"])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes."""
    docs = table(spark, folder, "documents")
    mixed = mixing.mix(docs.select(F.col("doc_id").alias("key"), "source", mixing.word_count("text").alias("size")))
    return mixed.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 64."""
    docs = table(spark, folder, "documents").select("doc_id")
    return sharding.place(docs, ["doc_id"], [f"shard-{i:05d}" for i in range(64)])


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id") == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out), pieces.vocabulary(bpe_model()))
    best = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(docs, model).alias("best"))
    return best.select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labelled ones of ``docs``; repeated labels of a document count once."""
    return toxicity.train(toxicity.labelled_texts(docs.select("doc_id", "text"), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id") == 0, F.lit(False))
    model = toxicity_model(docs.where(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def hmm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out of training."""
    return hmm.score(table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id") == 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def dictionary() -> secret_scan.Dictionary:
    """The words among the public model's pieces."""
    return secret_scan.Dictionary([p.strip(pieces.SPACE) for p in pieces.vocabulary(bpe_model())])


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every opaque string in the documents, with the chance that it is a secret."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return secret_scan.scan(docs, dictionary(), path="source").drop("source", "features")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the lines that three or more share."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back together."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    made = middle_filling.rearrange(docs)
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_filling.restore("output", "form"), 256).alias("restored_sha256"),
    )
