"""Reading export CSV files directly.

``read_export_csv`` uses Spark's CSV reader (quotes honoured, a header
per file).  Without inference every column is a nullable string under its
canonical name, so codes keep their leading zeros and no extra pass is
spent on inference; with inference the reader samples the values, as the
seasonal and demographics programs did.  ``read_export_lines`` gives the
raw lines, for the programs that split them at commas themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.joins import join_dimension
from blotter.tables import REPORT_COLUMNS
from blotter.workspace import work_root

EXPORT_STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])


def read_export_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Export CSV files under ``path`` with their header.

    ``infer=False``: 28 string columns named ``dr_no`` .. ``lon``.
    ``infer=True``: the header's own names, types inferred from the values.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(EXPORT_STRING_SCHEMA).option("enforceSchema", True).csv(path)


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export CSV files as report rows: the stored table's names and types
    (``dr_no`` bigint, ``lat``/``lon`` double, the rest text)."""
    raw = read_export_csv(spark, path, infer=False)
    cols = [F.col(c) for c in REPORT_COLUMNS]
    cols[0] = F.col("dr_no").try_cast("long").alias("dr_no")
    cols[-2] = F.col("lat").try_cast("double").alias("lat")
    cols[-1] = F.col("lon").try_cast("double").alias("lon")
    return raw.select(*cols)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path``, header lines included:
    ``file_name``, ``line_no`` (from 1) and ``value``.  Only a line feed ends a
    line.  In a folder partitioned by ``file_name`` that is the name, and lines are
    numbered over all its parts in the order of their names; else it is the file's own.

    A large file is read in blocks by several tasks.  Each line is numbered
    within its block first; a table with one row per block then gives the
    number of lines before it.
    """
    work_root(spark)
    reader = spark.read.option("lineSep", "\n")
    raw = reader.text(path)
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    if "file_name" in raw.columns:
        # A name of digits only stays text, with its leading zeros.
        raw, name = reader.schema("value string, file_name string").text(path), F.col("file_name")
    rows = raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"), "value")
    whole = F.col("file_name" if "file_name" in raw.columns else "_file")
    blocks = rows.groupBy("_file", "_block").agg(F.first(whole).alias("_whole"), F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_whole").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).checkpoint()
    return join_dimension(rows, blocks, ["_file", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "value")
