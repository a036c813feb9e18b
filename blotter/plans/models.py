"""Learned models: geographic hot spots (k-means), a weapon-use
classifier, a crime-code classifier from MO codes, and a daily count
forecast per area.

Models are trained and applied as distributed jobs, by Spark MLlib's
estimators or, with very many classes, by ``operators.softmax``; only model
parameters (k centres, coefficient vectors) live on the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import hour_of, signed_int_or_null, time_hhmm
from blotter.operators import softmax
from blotter.operators.tokens import tokens
from blotter.workspace import work_root


# ---------------------------------------------------------------- k-means

def hotspot_points(reports: DataFrame) -> DataFrame:
    """Distinct (report, lat, lon) points, withheld 0,0 and nulls left out."""
    lat, lon = F.col("lat"), F.col("lon")
    return (reports.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
            .select("dr_no", "lat", "lon").distinct())


def _nearest(centers: list[tuple[float, float]]) -> Column:
    """0-based index of the nearest centre (ties to the lower index)."""
    d = [(F.col("lat") - F.lit(a)) ** 2 + (F.col("lon") - F.lit(b)) ** 2 for a, b in centers]
    best = F.array_min(F.array(*d))
    return (F.array_position(F.array(*d), best) - 1).cast("int")


def geo_hotspot_clusters(reports: DataFrame, k: int = 25, seed: int = 7,
                         max_iter: int = 300) -> DataFrame:
    """``k`` geographic clusters of incident points by k-means (Euclidean
    distance in degrees): centre, and number of points.

    MLlib's k-means (k-means|| start) brings the centres close in at most
    ``max_iter`` passes.  Lloyd steps then run until a step moves no point to
    another cluster, however many that takes, so the result is a fixed point:
    every centre is the mean of the points nearest to it.  Each step is one
    aggregate of k rows that also counts the points whose cluster changed;
    only those rows reach the driver.
    """
    # Written once to the shared checkpoint folder, so a lost executor costs
    # a reread, not a recomputation; kept in memory while the passes run.
    spark = reports.sparkSession
    work_root(spark)
    points = hotspot_points(reports).checkpoint().persist()
    try:
        feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(feats)
        centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        previous, moved = None, 1
        while moved:
            current = _nearest(centers)
            changed = current != _nearest(previous) if previous else F.lit(True)
            stats = (points.select(current.alias("cluster_id"), changed.alias("moved"), "lat", "lon")
                     .groupBy("cluster_id")
                     .agg(F.avg("lat").alias("a"), F.avg("lon").alias("b"), F.count_if("moved").alias("m"),
                          F.count(F.lit(1)).alias("n"))
                     .collect())
            moved = sum(r["m"] for r in stats)
            previous, centers = centers, list(centers)
            for r in stats:
                centers[r["cluster_id"]] = (r["a"], r["b"])
    finally:
        points.unpersist()
    return spark.createDataFrame([(r["cluster_id"], r["a"], r["b"], r["n"]) for r in stats],
                                 "cluster_id int, center_lat double, center_lon double, points bigint")


# ---------------------------------------------------------- classifiers

def one_example_per_report(reports: DataFrame) -> DataFrame:
    """Any one row per report number."""
    return reports.dropDuplicates(["dr_no"])


def is_test(dr_no: Column | str = "dr_no", folds: int = 10) -> Column:
    """The held-out tenth: report numbers divisible by ``folds``."""
    c = F.col(dr_no) if isinstance(dr_no, str) else dr_no
    return (c % folds) == 0


def _examples(reports: DataFrame, *columns: str) -> DataFrame:
    """One example per report number, with these columns and the derived features.

    Other columns go first: the texts among them would be sorted and kept with
    every example."""
    used = dict.fromkeys(["dr_no", *columns, "mocodes", "vict_age", "time_occ"])
    ex = _context_features(one_example_per_report(reports.select(*(c for c in used if c in reports.columns))))
    return ex.drop("mocodes", "vict_age", "time_occ")


def _context_features(df: DataFrame) -> DataFrame:
    age = signed_int_or_null("vict_age")
    return df.withColumn("mo_tokens", F.coalesce(
        F.filter(tokens("mocodes"), lambda x: x != F.lit("")), F.array().cast("array<string>"))
    ).withColumn("age", F.coalesce(age, F.lit(-1)).cast("double")) \
     .withColumn("age_known", age.isNotNull().cast("double")) \
     .withColumn("hour_txt", F.coalesce(hour_of(time_hhmm("time_occ")).cast("string"), F.lit("?")))


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    """Stages that turn all these columns into indicators, fitted in one pass."""
    indexed, outs = [f"{c}_ix" for c in cols], [f"{c}_oh" for c in cols]
    return [StringIndexer(inputCols=cols, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=indexed, outputCols=outs, handleInvalid="keep")], outs


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna("?", subset=cols)


def weapon_use_classifier(reports: DataFrame, max_iter: int = 50) -> DataFrame:
    """Probability that a report records a weapon, for the held-out
    reports, from a logistic regression over its other fields."""
    cats = ["crm_cd", "premis_cd", "vict_sex", "vict_descent", "area", "status", "part_1_2",
            "hour_txt"]
    ex = _fill(_examples(reports, *cats, "weapon_used_cd"), cats).withColumn(
        "label", F.col("weapon_used_cd").isNotNull().cast("double")).drop("weapon_used_cd")
    # Every fitting stage reads the examples; keep them instead of
    # recomputing the per-report de-duplication for each stage.
    ex = ex.persist()
    train, test = ex.where(~is_test()), ex.where(is_test())
    stages, outs = _categorical(cats)
    stages += [
        CountVectorizer(inputCol="mo_tokens", outputCol="mo_vec", binary=True),
        VectorAssembler(inputCols=outs + ["mo_vec", "age", "age_known"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=1e-4, elasticNetParam=0.0),
    ]
    try:
        model = Pipeline(stages=stages).fit(train)
    finally:
        ex.unpersist()
    scored = model.transform(test)
    return scored.select("dr_no", vector_to_array("probability")[1].alias("p_armed"))


def crime_code_from_mo_classifier(reports: DataFrame, max_iter: int = 50) -> DataFrame:
    """Predicted crime code of each held-out report with MO codes, from a
    multinomial logistic regression over its MO codes, premise, weapon,
    victim, area and hour, learned in at most ``max_iter`` passes."""
    cats = ["premis_cd", "weapon_used_cd", "vict_sex", "area", "hour_txt"]
    described = reports.where(F.col("mocodes").isNotNull())
    # A code that no training report has is still scored when held out.
    taught = described.where(~is_test() & F.col("crm_cd").isNotNull())
    train, test = (_fill(_examples(r, *cats, "crm_cd"), cats) for r in (taught, described.where(is_test())))
    indexed = [f"{c}_ix" for c in [*cats, "crm_cd"]]
    # The values are listed from all training rows, so that this needs no shuffle.
    coder = Pipeline(stages=[
        StringIndexer(inputCols=[*cats, "crm_cd"], outputCols=indexed, handleInvalid="keep"),
        CountVectorizer(inputCol="mo_tokens", outputCol="mo_vec", binary=True),
    ]).fit(_fill(_context_features(taught), cats))
    *values, codes = coder.stages[0].labelsArray
    # Features are numbered column by column; each column has one more for other values.
    starts = [0, *accumulate(len(v) + 1 for v in values)]
    age_known, mo = starts[-1], starts[-1] + 2
    slots = F.concat(
        F.array(*(F.col(f"{c}_ix").cast("int") + at for c, at in zip(cats, starts)), F.col("age_known").cast("int") + age_known),
        F.transform(F.unwrap_udt("mo_vec")["indices"], lambda i: i + mo))

    def coded(ex: DataFrame) -> DataFrame:
        return coder.transform(ex).select("dr_no", F.col("crm_cd_ix").cast("int").alias("label"), slots.alias("slots"), "age")

    # Report numbers follow date and area; steps need mixed examples.
    kept = coded(train).sortWithinPartitions(F.xxhash64("dr_no")).drop("dr_no").persist()
    try:
        oldest = max(kept.agg(F.max(F.abs("age"))).first()[0], 1.0)
        amount = (F.col("age") / oldest).cast("float").alias("amount")
        coefficients = softmax.fit(kept.select("label", "slots", amount), mo + len(coder.stages[1].vocabulary), len(codes), 1e-4, max_iter)
    finally:
        kept.unpersist()
    scored = coded(test).select("dr_no", "slots", amount).mapInArrow(softmax.likeliest(coefficients, "dr_no"), "dr_no bigint, label int")
    return scored.select("dr_no", F.element_at(F.lit(codes), F.col("label") + 1).alias("predicted_crm_cd"))


# -------------------------------------------------------------- forecast

def area_daily_forecast(incidents: DataFrame, police_areas: DataFrame, horizon: int = 28,
                        level_days: int = 28, profile_weeks: int = 12) -> DataFrame:
    """Daily incident forecast per listed area for the ``horizon`` days
    after the last occurrence date in the data.

    Forecast = the area's mean daily count over the last ``level_days``
    days, times its weekday factor (mean count on that weekday over the
    last ``profile_weeks`` weeks, over the mean of all those days).  The
    band is a Poisson 95% interval around the forecast.  Everything is a
    grouped aggregate over an area-by-day grid; the last day is a scalar
    subquery.
    """
    last = incidents.agg(F.max("occurred_date")).scalar()
    span = 7 * profile_weeks
    first = F.date_sub(last, span - 1)
    areas = police_areas.select(F.col("area").alias("area_code")).distinct()
    grid = areas.select("area_code", F.explode(F.sequence(first, last)).alias("day"))
    recent = incidents.where(F.col("occurred_date").between(first, last)).select(
        "area_code", F.col("occurred_date").alias("day"))
    counts = recent.groupBy("area_code", "day").agg(F.count(F.lit(1)).alias("n"))
    daily = grid.join(counts, ["area_code", "day"], "left").select(
        "area_code", "day", F.coalesce("n", F.lit(0)).alias("n"),
        F.dayofweek("day").alias("dow"),
        (F.date_diff(last, F.col("day")) < level_days).alias("in_level"))
    per_area = daily.groupBy("area_code").agg(
        F.avg("n").alias("profile_mean"),
        F.avg(F.when(F.col("in_level"), F.col("n"))).alias("level"))
    per_dow = daily.groupBy("area_code", "dow").agg(F.avg("n").alias("dow_mean"))
    future = areas.select("area_code", F.explode(
        F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day")
    ).withColumn("dow", F.dayofweek("day"))
    f = future.join(per_area, "area_code").join(per_dow, ["area_code", "dow"], "left")
    factor = F.when(F.col("profile_mean") > 0, F.coalesce("dow_mean", F.lit(0.0)) / F.col("profile_mean")).otherwise(F.lit(1.0))
    fc = (F.col("level") * factor)
    out = f.select("area_code", "day", fc.alias("forecast"))
    half = F.lit(1.96) * F.sqrt(F.col("forecast"))
    return out.select("area_code", "day", "forecast",
                      F.greatest(F.col("forecast") - half, F.lit(0.0)).alias("lower"),
                      (F.col("forecast") + half).alias("upper"))
