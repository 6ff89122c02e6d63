"""Prepares a document corpus for training, stage by stage.

Toxic documents go first, then near duplicates and secrets; sources are then
mixed to their target sizes, and the texts that remain are encoded to pieces.
Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
beside ``documents``, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, pieces, queries, secret_scan, simhash, toxicity
from tidemark.llm.columns import drop_columns, free_name
from tidemark.session import checkpointed, new_workspace


def own_key(docs: DataFrame) -> Column:
    """The document's id, or a number from its text where it has none."""
    return F.coalesce(F.col("doc_id"), F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the classifier does not call toxic."""
    model = queries.toxicity_model(docs, queries.table(spark, folder, "labels"))
    return docs.where(toxicity.score("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of every near-duplicate group.

    Repeated rows of one id count as one document.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, own_key(docs))
    groups = simhash.near_groups(keyed, key=key, shingle=4, max_bits=4)
    first = checkpointed(groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("rows")))
    kept = keyed.join(first.where("rows = 1"), key, "left_semi")
    repeated = first.where("rows > 1")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts and brings their lengths up to date."""
    clean = secret_scan.redact(docs, queries.dictionary(), path="source")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats each document as often as its source's target asks for.

    Rows that share an id and a source are drawn together.
    """
    key, copy = free_name(docs, "_key"), free_name(docs, "_copy")
    keyed = docs.withColumn(key, own_key(docs))
    sizes = keyed.groupBy(F.col(key).alias("key"), "source").agg(F.sum(mixing.word_count("text")).alias("size"))
    drawn = mixing.mix(sizes).where("copies > 0").select(F.col("key").alias(key), F.col("source").alias(copy), "copies")
    taken = keyed.join(drawn.withColumnRenamed("copies", f"{copy}_n"), (keyed[key] == drawn[key]) & keyed["source"].eqNullSafe(drawn[copy])).drop(drawn[key])
    repeated = taken.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(f"{copy}_n").cast("int"))))
    return drop_columns(repeated, [key, copy, f"{copy}_n"])


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every text in place of the text, and whether they decode to it."""
    coded = docs.select("doc_id", "lang", "source", pieces.encode_checked("text", queries.bpe_model()).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", "coded.exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    place = new_workspace(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
