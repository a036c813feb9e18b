"""Addresses: misspelt ones, and how many different ones had incidents in any
range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import normalise_location
from blotter.workspace import work_root


def misspelt_addresses(reports: DataFrame, min_letters: int = 4) -> DataFrame:
    """Pairs of addresses that differ by one letter in one word: ``location``, the
    one with more reports, ``suspect``, the other, and their report numbers.

    The word has at least `min_letters` characters in both, letters only, so house
    numbers and directions must agree.  Two words that differ by one letter become
    equal when each loses at most one.  Every address is therefore filed under its
    words with one of them shortened in each way, and only those that meet are
    compared.
    """
    work_root(reports.sparkSession)
    places = reports.select("dr_no", normalise_location("location").alias("location")).where("location is not null")
    places = places.groupBy("location").agg(F.count_distinct("dr_no").alias("reports")).checkpoint()
    words = places.select("location", "reports", F.split("location", " ").alias("words"))
    words = words.select("*", F.posexplode("words").alias("place", "word")).where(F.col("word").rlike(f"^\\p{{L}}{{{min_letters},}}$"))
    word = F.col("word")
    shorter = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.when(i == 0, word).otherwise(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))))
    before, after = (F.array_join(part, " ") for part in (F.slice("words", F.lit(1), F.col("place")), F.slice("words", F.col("place") + 2, F.size("words"))))
    filed = words.select("location", "reports", "word", F.explode(F.array_distinct(shorter)).alias("left"), "place", before.alias("before"), after.alias("after"))
    key = ["place", "before", "after", "left"]
    filed = filed.checkpoint()
    other = filed.select(*key, F.col("location").alias("location_2"), F.col("reports").alias("reports_2"), F.col("word").alias("word_2"))
    pairs = filed.hint("merge").join(other, key).where((F.col("location") < F.col("location_2")) & (F.levenshtein("word", "word_2") == 1))
    swap = F.col("reports_2") > F.col("reports")

    def either(first: str, second: str) -> Column:
        return F.when(swap, F.col(second)).otherwise(F.col(first))

    return pairs.select("location", "location_2", "reports", "reports_2").distinct().select(
        either("location", "location_2").alias("location"), either("location_2", "location").alias("suspect"),
        either("reports", "reports_2").alias("reports"), either("reports_2", "reports").alias("suspect_reports"))


#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 %.
SKETCH_SIZE = 14


def write_daily_locations(incidents: DataFrame, path: str) -> None:
    """Store one sketch per day of occurrence of the addresses that had incidents.

    ``incidents`` has ``occurred_date`` and ``location``; rows without either are
    left out.  Days can be added later as further files.
    """
    places = incidents.select(F.col("occurred_date").alias("day"), normalise_location("location").alias("location")).where("day is not null and location is not null")
    places.groupBy("day").agg(F.hll_sketch_agg("location", F.lit(SKETCH_SIZE)).alias("locations")).write.parquet(path)


def distinct_locations(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """About how many different addresses had incidents from ``first_day`` to
    ``last_day``, from the stored sketches alone.

    Without `ranges`, there is one for each month with incidents: the twelve months
    that end with it.  A range without any has 0.
    """
    daily = spark.read.parquet(path)
    if ranges is None:
        months = daily.select(F.trunc("day", "month").alias("month")).distinct()
        periods = months.select(F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"))
    else:
        periods = spark.createDataFrame([*ranges], "first_day date, last_day date").distinct()
    days = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(daily, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("locations").alias("locations"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("locations"), F.lit(0)).cast("long").alias("distinct_locations"))
