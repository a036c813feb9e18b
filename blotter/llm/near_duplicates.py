"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles yields two values, the minimum and the
maximum, so half as many permutations give a signature of the same length,
unbiased and of lower variance.  No band holds both values of one permutation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import minhash as mh
from blotter.llm import shingles as sh
from blotter.workspace import work_root

BANDS = 16
VALUES_PER_BAND = 3


def _sign(n_bands: int, size: int):
    factors = mh.multipliers(n_bands * VALUES_PER_BAND // 2, seed=3)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in sh.batch_words(batch["text"]):
                values, bounds = sh.run_shingles(run, size)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    values[a:b].sort()
                new = np.append(True, values[1:] != values[:-1])[: len(values)]
                full = np.diff(bounds) > 0
                starts = bounds[:-1][full]
                new[starts] = True
                sums = np.zeros((3, len(full)), np.int64)
                if len(starts):
                    distinct = values * new
                    sums[0, full] = np.add.reduceat(new, starts, dtype=np.int64)
                    sums[1, full] = np.add.reduceat(distinct, starts).view(np.int64)
                    sums[2, full] = np.add.reduceat(sh.mix(distinct), starts).view(np.int64)
                bands = mh.band_column(mh.extremes(values, bounds, factors, both=True), n_bands, bounds)
                ids = batch["doc_id"].slice(run.first, len(full))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, sums), bands], names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return sign


def near_duplicates(documents: DataFrame, percent: int = mh.PERCENT, size: int = sh.SHINGLE_WORDS, n_bands: int = BANDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Two documents are linked if their sets of `size`-word shingles share at
    least `percent` hundredths of their union; a component is named after its
    smallest doc_id, which is the document kept.  Documents with equal sets are
    one node of the graph, so a text with very many copies costs no more pairs
    than a single one.

    A null, empty or blank text has no shingles and is linked with nothing.  A
    row without doc_id takes no part and isn't returned.  Repeated rows are
    returned as often as they come.  Other columns are ignored.
    """
    work_root(documents.sparkSession)
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    signed = texts.mapInArrow(_sign(n_bands, size), "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>").checkpoint()
    equal = signed.where("n_shingles > 0").groupBy("print_a", "print_b").agg(F.min("doc_id").alias("item"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    signed_items = equal.select("item", "bands")
    pairs = mh.candidate_pairs(signed_items).checkpoint()
    groups = mh.similar_groups(signed_items, texts.withColumnRenamed("doc_id", "item"), pairs, percent, size)
    named = equal.join(groups, "item").select("print_a", "print_b", F.col("component").alias("component_id")).checkpoint()
    own = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles", "print_a", "print_b").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept")))
