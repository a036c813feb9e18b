"""What becomes of reports over time and where they concentrate: clearance by
month of report, the time to an arrest, the concentration of crime on few addresses,
and a profile of the raw report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import normalise_location, us_date, utc_date, year_month


def clearance_by_report_month(reports: DataFrame, updates: DataFrame,
                              days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Report numbers per month of report, and how many of them led to an
    arrest within each number of ``days``.

    A number is null while its outcome is open: as long as the month's last day
    plus the days lies after the feed's last change.
    """
    first = (reports.groupBy("dr_no").agg(F.min(us_date("date_rptd")).alias("reported"))
             .where(F.col("reported").isNotNull()))
    arrests = (updates.where(F.col("status").isin("AA", "JA"))
               .groupBy("dr_no").agg(F.min(utc_date("updated_at")).alias("arrested")))
    last = F.lit(updates.agg(F.max(utc_date("updated_at")).alias("d")).first()["d"]).cast("date")
    within = F.date_diff("arrested", "reported")
    counts = (first.join(arrests, "dr_no", "left")
              .groupBy(F.trunc("reported", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("reports"),
                   *[F.count_if(within <= d).alias(f"cleared_{d}") for d in days]))
    known = [F.when(F.date_add(F.last_day("month"), d) <= last, F.col(f"cleared_{d}")).alias(f"cleared_{d}")
             for d in days]
    return counts.select(year_month("month").alias("year_month"), "reports", *known)


def time_to_arrest_by_crime_type(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """How long cases of each crime code stay without an arrest: for each number of
    days with arrests, the cases still open until then (``at_risk``), the
    ``arrests``, and ``open_share``, the estimated share of cases open after it.

    A case without an arrest counts for as long as the feed goes on after its
    report, so recent cases don't make arrests look rare.  Cases reported after the
    feed's last change are left out.
    """
    cases = reports.groupBy("dr_no").agg(F.min("crm_cd").alias("crm_cd"), F.min(us_date("date_rptd")).alias("reported"))
    arrests = updates.where(F.col("status").isin("AA", "JA")).groupBy("dr_no").agg(F.min(utc_date("updated_at")).alias("arrested"))
    end = F.lit(updates.agg(F.max(utc_date("updated_at")).alias("d")).first()["d"]).cast("date")
    watched = cases.where(F.col("reported") <= end).join(arrests, "dr_no", "left")
    days = F.greatest(F.date_diff(F.coalesce("arrested", end), "reported"), F.lit(0))
    counts = watched.groupBy("crm_cd", days.alias("days")).agg(F.count(F.lit(1)).alias("cases"), F.count("arrested").alias("arrests"))
    # A few thousand days for each type from here on.
    later = Window.partitionBy("crm_cd").orderBy(F.desc("days"))
    at_risk = counts.select("crm_cd", "days", F.sum("cases").over(later).alias("at_risk"), "arrests").where("arrests > 0")
    so_far = Window.partitionBy("crm_cd").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.withColumn("open_share", F.product(1 - F.col("arrests") / F.col("at_risk")).over(so_far))


def crime_concentration_by_year(reports: DataFrame) -> DataFrame:
    """How few addresses hold a quarter and a half of each year's reports.

    Addresses are grouped by their number of reports first.  The running totals
    then need one row per year and number, not one per address, and within such
    a group a division tells how many addresses are needed.
    """
    one = reports.groupBy("dr_no").agg(
        F.year(F.min(us_date("date_occ"))).alias("year"),
        F.min(normalise_location("location")).alias("location")).where(F.col("year").isNotNull())
    places = one.groupBy("year", "location").agg(F.count(F.lit(1)).alias("n"))
    sizes = places.groupBy("year", "n").agg(F.count(F.lit(1)).alias("places"))
    busiest = Window.partitionBy("year").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("year")
    sums = sizes.select(
        "year", "n", "places", F.sum(F.col("n") * F.col("places")).over(whole).alias("reports"),
        F.coalesce(F.sum(F.col("n") * F.col("places")).over(busiest), F.lit(0)).alias("held"),
        F.coalesce(F.sum("places").over(busiest), F.lit(0)).alias("before"))

    def needed(parts: int):
        # Reports still missing from this group, in units of 1 / parts.
        missing = F.col("reports") - parts * F.col("held")
        more = F.ceil(missing / (parts * F.col("n")))
        return F.min(F.when((missing > 0) & (more <= F.col("places")), F.col("before") + more)).cast("bigint")

    return sums.groupBy("year").agg(
        F.max("reports").alias("reports"), F.sum("places").alias("locations"),
        needed(4).alias("quarter_locations"), needed(2).alias("half_locations"),
    ).withColumn("half_share", F.col("half_locations") / F.col("locations"))


def incident_column_profile(reports: DataFrame) -> DataFrame:
    """For every column: rows, nulls, distinct values, values with a leading or
    trailing space, and the most frequent value.

    Each row yields its values with their columns, and one aggregate counts
    them, so a column's most frequent value is combined before it is shuffled.
    """
    text = {f.name for f in reports.schema if isinstance(f.dataType, T.StringType)}
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in reports.columns])
    counts = (reports.select(F.explode(values).alias("v")).select("v.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    value, n = F.col("value"), F.col("n")
    is_text = F.col("column_name").isin(*text)
    padded = is_text & (value.startswith(" ") | value.endswith(" "))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("least"), value.alias("value"))))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.when(padded, n)), F.lit(0)).alias("padded"),
        top.alias("top"))
    return found.select("column_name", "rows", "nulls", "distinct_values", "padded",
                        F.when(is_text, F.col("top.value")).alias("top_value"),
                        F.coalesce(-F.col("top.least"), F.lit(0)).alias("top_rows"))
