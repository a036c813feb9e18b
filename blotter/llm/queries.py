"""The corpus operators applied to whole stored tables.

Each function takes a session and the folder holding the tables
(``documents``, ``benchmark``, ``labels``, ``conversations``, ``embeddings``)
and returns the operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import centroids, chat, class_model, decontamination, languages, lines, near_duplicates, pieces, quality, toxicity, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold of `n`, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & (_fold(5) != 0))
    # Both sides are thinned alike before they meet, so few texts are shuffled.
    share = min(1.0, toxicity.SAMPLE / max(1, labels.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    labelled = documents.where(picked & (_fold(5) != 0)).join(labels.where(picked), "doc_id")
    return toxicity.score_toxicity(documents, toxicity.fit_toxicity(labelled), "doc_id", (_fold(5) == 0).alias("held_out"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(F.col("quality").isNotNull() & (_fold(5) != 0))
    # Both sides are thinned alike before they meet, so few texts are shuffled.
    share = min(1.0, quality.SAMPLE / max(1, labels.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    labelled = documents.where(picked & (_fold(5) != 0)).join(labels.where(picked), "doc_id")
    model = quality.fit_quality(labelled, numbers=["n_chars"])
    return quality.score_quality(documents, model, "doc_id", (_fold(5) == 0).alias("held_out"), numbers=["n_chars"], threshold=0.3)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster of sixteen, its distance to the centroid, the sums of
    these distances and a digest of the centroid, in components scaled to integers."""
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < 1e12, F.floor(x.cast("double") * 64)))
    found = centroids.cluster_vectors(_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whole.alias("v")), dimensions=64)
    clusters = found.clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines of passages that occur earlier."""
    return lines.deduplicate_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence of a benchmark item in a document."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents outside fold 1 of 3."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(documents.where(_fold(3) != 1))
    return languages.identify_languages(documents, model, "doc_id", (_fold(3) == 1).alias("held_out"))


def digested_threads(rows: DataFrame) -> DataFrame:
    """Each conversation in the chat template, as digests of what it says when
    read back.  A conversation (``conv_id``) is a thread in which every row replies
    to the one before, by ``turn``; rows without conv_id are left out."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = rows.where("conv_id is not null").select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text", F.lit(0.0).alias("score"))
    messages = messages.withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))
    return chat.digest_conversations(chat.format_branches(messages, best=1)).drop("branch").withColumnRenamed("tree", "conv_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by exact inner product of
    components scaled to integers."""
    rows = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), (F.col("vec_id") % 50 == 0).alias("query"), vectors.scaled("embedding", 256).alias("v"))
    found = vectors.largest_products(rows, k=5)
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a class-based model of the documents outside fold 1 of 5."""
    return class_model.score_documents(_table(spark, data_dir, "documents"), _fold(5) == 1)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids.  `model_file` defaults to the piece
    vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_documents(_table(spark, data_dir, "documents"), model_file)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "exact")
