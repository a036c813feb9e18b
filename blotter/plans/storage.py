"""Writing the canonical incident table partitioned by month of occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import year_month


def write_incidents_by_month(incidents: DataFrame, path: str,
                             max_records_per_file: int = 5_000_000) -> None:
    """Write every row once into the partition of its occurrence
    ``yyyy-MM`` (null dates into the null partition).  Only partitions
    present in the input are replaced; others stay as they are.

    Rows are dealt out by ranges of month and incident, so each task holds one
    or two months, a large month is split over several tasks, and the number of
    files follows the size of the data.
    """
    (incidents.withColumn("year_month", year_month("occurred_date"))
     .repartitionByRange("year_month", "incident_id")
     .write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month")
     .parquet(path))


def read_incidents_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The partitioned table back, ``year_month`` as text."""
    full = T.StructType(list(schema.fields) + [T.StructField("year_month", T.StringType())])
    return spark.read.schema(full).parquet(path)


def partition_summary(table: DataFrame) -> DataFrame:
    """Rows and distinct incident ids per ``year_month`` partition."""
    return table.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("incident_id").alias("incidents"))
