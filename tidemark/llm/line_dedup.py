"""Removal of lines that many documents share, with levelled runs of line hashes.

Documents come in batches, those with the largest ids first.  The hashes of all
lines met so far lie in runs, each sorted by hash and cut into the same buckets.
A batch's lines are merged with every run; what no run holds is new, stays in the
document that brought it, and becomes a run of its own.  When a level is full its
runs are merged into one of the next level, so a batch meets few runs however
many came before.  Lines that a run does hold are repeats, and only these are
counted and dropped.

A line's key is the line without white space at its ends, in lower case.  Runs
hold two independent 64-bit hashes of it.  All work is done by DataFrame
functions and joins.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import drop_columns, free_name
from tidemark.session import checkpointed, new_workspace
from tidemark.sources.tables import remove_own_path

SPACES = " \t\n\v\f\r"
HASHES = ["hash", "more"]


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class LineRuns:
    """The hashes of lines seen so far, each with the document that keeps the line.

    Runs are bucketed by hash, so merging a batch with them moves only the batch.
    """

    spark: SparkSession
    place: str
    most: int = 4  # runs of a level before they are merged
    levels: list[list[str]] = field(default_factory=list)
    made: list[str] = field(default_factory=list)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hashes no run holds."""
        for name in [name for level in self.levels for name in level]:
            lines = lines.join(self.spark.table(name).select(HASHES), HASHES, "left_anti")
        return lines

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, *HASHES).sortBy(*HASHES).option("path", f"{self.place}/{name}").saveAsTable(name)
        self.made.append(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Stores unseen lines as a run, merges full levels, and returns the run."""
        name, level = self._write(lines), 0
        run = self.spark.table(name)
        while True:
            self.levels += [[]] * (level + 1 - len(self.levels))
            self.levels[level] = [*self.levels[level], name]
            if len(self.levels[level]) < self.most:
                return run
            merged = self.spark.table(self.levels[level][0])
            for other in self.levels[level][1:]:
                merged = merged.union(self.spark.table(other))
            self.levels[level], level = [], level + 1
            name = self._write(merged.repartition(*HASHES))

    def close(self) -> None:
        """Takes the runs out of the session's catalog; their files stay."""
        for name in self.made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def repeated_lines(lines: DataFrame, batches: int, runs: LineRuns, place: str) -> DataFrame:
    """The rows of ``lines(batch, doc, hash, more, ...)`` that a document of an
    earlier batch, or one with a larger id, has too."""
    spark = lines.sparkSession
    lines.write.partitionBy("batch").parquet(f"{place}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{place}/lines")
    for number in range(batches):
        own = lines.where(F.col("batch") == number)
        keepers = own.groupBy(HASHES).agg(F.max("doc").alias("doc"))
        new = runs.add(runs.unseen(keepers))
        # The document is part of the join's key, so a line that very many
        # documents have is spread over all tasks.
        own, new = own.alias("own"), new.alias("new")
        same = (F.col("own.hash") == F.col("new.hash")) & (F.col("own.more") == F.col("new.more")) & F.col("own.doc").eqNullSafe(F.col("new.doc"))
        own.join(new, same, "left_anti").write.mode("append").parquet(f"{place}/repeats")
    return spark.read.schema(lines.schema).parquet(f"{place}/repeats")


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_documents: int = 3, batches: int = 6) -> DataFrame:
    """``docs`` without the lines that other documents share, with ``n_lines`` and ``n_dropped``.

    A line whose key has ``min_chars`` characters or more and occurs in
    ``min_documents`` documents or more stays only in the one with the largest
    id, as often as it occurs there.  A null text is an empty one, and an empty
    text is one empty line.  Ids are numbers; rows with equal ids are one
    document, as are those without an id, which come last.  Columns named
    ``n_lines`` and ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    place = new_workspace(spark, "line-dedup")
    doc, whole, source, places, all_lines = (free_name(docs, n) for n in ("_doc", "_whole", "_source", "_places", "_lines"))
    docs = drop_columns(docs, ["n_lines", "n_dropped"]).withColumn(text, F.coalesce(text, F.lit("")))
    cuts = sorted(set(docs.approxQuantile(key, [i / batches for i in range(1, batches)], 0.01)), reverse=True) if batches > 1 else []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + F.coalesce((F.col(key) < cut).cast("int"), F.lit(1))

    lines = docs.select(batch.alias("batch"), F.col(key).alias("doc"), F.xxhash64(text).alias("source"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    lines = lines.select("batch", "doc", "source", "at", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("more"))
    runs = LineRuns(spark, place)
    repeats = repeated_lines(lines, len(cuts) + 1, runs, place)
    others = repeats.select("doc", *HASHES).distinct().groupBy(HASHES).agg(F.count("*").alias("others"))
    # Stored, both sides of the join are shuffled as they are, and Spark can split a line that very many have.
    others.where(F.col("others") >= min_documents - 1).select(HASHES).write.parquet(f"{place}/common")
    common = repeats.join(spark.read.schema(repeats.select(HASHES).schema).parquet(f"{place}/common"), HASHES)
    dropped = common.groupBy(F.col("doc").alias(doc), F.col("source").alias(source)).agg(F.collect_set("at").alias(places))
    dropped = checkpointed(dropped)
    runs.close()
    remove_own_path(spark, place)

    whole_text = docs.withColumn(whole, F.xxhash64(text))
    joined = whole_text.join(dropped, F.col(key).eqNullSafe(F.col(doc)) & (F.col(whole) == F.col(source)), "left")
    joined = joined.withColumn(all_lines, F.split(text, "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), places)
    left = F.array_join(F.transform(kept, lambda at: F.get(F.col(all_lines), at)), "\n")
    return joined.select(
        *[F.coalesce(left, F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_dropped"),
    )
