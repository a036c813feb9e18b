"""Line deduplication by overlapping windows of three lines.

A line that recurs alone (a greeting, a licence notice) is left alone; three
lines that recur in a row are a copied passage.  Everything here is a Spark
expression, so the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.workspace import work_root

WINDOW = 3


def repeated_lines(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``version`` and ``gone``: the positions (from 0) of the lines that
    lie in a later occurrence of a window of `window` lines.

    ``version`` tells different texts of one doc_id apart.  Occurrences are ordered
    by doc_id, version and position.  Since every line named
    here has an earlier copy, the earliest copy of each always stays.
    """
    work_root(documents.sparkSession)
    # Two differently seeded hashes of 64 bits tell windows apart.
    hashes = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(window), line).alias("b")))
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("version"), hashes.alias("h"))

    def key(i, part):
        return F.xxhash64(*(F.col("h")[i + k][part] for k in range(window))).alias(part)

    starts = F.sequence(F.lit(0), F.size("h") - window)
    windows = (texts.where(F.size("h") >= window)
               .select("doc_id", "version", F.posexplode(F.transform(starts, lambda i: F.struct(key(i, "a"), key(i, "b")))).alias("line", "w"))
               .select("doc_id", "version", "line", "w.*").checkpoint())
    place = F.struct("doc_id", "version", "line")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last").checkpoint()
    later = windows.join(repeated, ["a", "b"]).where(place != F.col("first"))
    covered = later.select("doc_id", "version", F.explode(F.array(*(F.col("line") + k for k in range(window)))).alias("line"))
    return covered.groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))


def deduplicate_lines(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the lines of repeated windows, with the added
    columns ``n_lines`` and ``n_removed``.

    A null text stays null with no lines; an empty text has one empty line.  A
    text of fewer than `window` lines is never changed, and one whose lines all
    go is left empty.  Rows without doc_id stay as they are.  A row that comes twice
    counts as one document; different texts with one doc_id are documents of their own.  Other columns stay as they are, except
    for earlier columns of the two added names, which are replaced.
    """
    gone = repeated_lines(documents, window).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: lines[i]), "\n"))
    joined = documents.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    return (joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
            .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn("text", text).drop("_id", "_version", "_gone"))
