"""Modus-operandi codes: the space-separated code list of each report,
turned into rows, counts, pairs and per-crime rankings.

A list is split at every single space: a repeated code counts again, and a
doubled or trailing space yields the empty code ``''`` (kept in the plain
counts, dropped where a code must be real).  Null lists give nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counting import count_by, rank_within, top_k
from blotter.operators.graph import connected_components
from blotter.operators.joins import join_dimension
from blotter.operators.tokens import distinct_nonempty_tokens, explode_tokens, token_pairs, tokens
from blotter.workspace import work_root


def mo_code_rows(incidents: DataFrame) -> DataFrame:
    """One row per (incident, token), every token kept."""
    return explode_tokens(incidents, "incident_id", "mo_codes", out="mo_code")


def mo_code_counts(incidents: DataFrame) -> DataFrame:
    """Occurrences of every token, most frequent first, ties by code."""
    rows = incidents.select(F.explode(tokens("mo_codes")).alias("mo_code"))
    return top_k(count_by(rows, "mo_code"), "mo_code", k=None)


def mo_code_counts_described(incidents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Token counts with the dictionary's description (exact code match),
    unknown codes kept with a null description, and each code's share of
    all tokens."""
    counts = count_by(incidents.select(F.explode(tokens("mo_codes")).alias("mo_code")), "mo_code")
    total = counts.agg(F.sum("n")).scalar()
    described = join_dimension(counts, dictionary.select("mo_code", "mo_desc"), "mo_code", "left")
    return described.select(
        "mo_code", "mo_desc",
        F.col("mo_desc").isNotNull().alias("known"),
        "n",
        (F.col("n") / total).cast("double").alias("share"),
    )


def mo_codes_per_report(incidents: DataFrame) -> DataFrame:
    """How many rows list each number of non-empty codes (null list: 0)."""
    n = F.coalesce(F.size(F.filter(tokens("mo_codes"), lambda x: x != F.lit(""))), F.lit(0))
    rows = incidents.select(n.cast("int").alias("codes"))
    return count_by(rows, "codes", name="reports").orderBy("codes")


def mo_code_sets(incidents: DataFrame) -> DataFrame:
    """Per row, the sorted set of its distinct non-empty codes."""
    return incidents.where(F.col("mo_codes").isNotNull()).select(
        distinct_nonempty_tokens("mo_codes").alias("codes"))


def mo_code_pair_counts(incidents: DataFrame) -> DataFrame:
    """Rows holding both codes, for every co-occurring pair ``a < b``."""
    pairs = mo_code_sets(incidents).select(F.explode(token_pairs(F.col("codes"))).alias("p"))
    return count_by(pairs.select("p.code_a", "p.code_b"), "code_a", "code_b")


def mo_code_pairs(incidents: DataFrame, min_count: int = 10) -> DataFrame:
    """Co-occurring code pairs seen in at least ``min_count`` rows."""
    return mo_code_pair_counts(incidents).where(F.col("n") >= min_count)


def frequent_mo_code_sets(reports: DataFrame, share: float = 0.0002, min_reports: int = 5) -> DataFrame:
    """Sets of three or more codes that occur together in at least `share` of the
    report numbers with codes and in `min_reports` of them: ``mo_codes`` in order,
    ``size`` and ``n``.

    A number has the codes of all its rows.  The search extends frequent sets only,
    code by code, each from the reports that hold it.  Reports that are alike in
    what is left to add are counted as one row.
    """
    work_root(reports.sparkSession)
    codes = distinct_nonempty_tokens(F.concat_ws(" ", F.collect_set("mocodes")))
    sets = reports.groupBy("dr_no").agg(codes.alias("rest")).where(F.size("rest") > 0)
    none = F.array().cast("array<string>")
    held = sets.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).select(none.alias("items"), "rest", "n").checkpoint()
    total = held.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(min_reports, math.ceil(total * share - 1e-6))
    found = held.limit(0).select("items", "n")
    while not held.isEmpty():
        # The codes that may follow each set.
        counts = held.select("items", F.explode("rest").alias("code"), "n").groupBy("items", "code").agg(F.sum("n").alias("n"))
        frequent = counts.where(F.col("n") >= least).checkpoint()
        found = found.unionByName(frequent.select(F.concat("items", F.array("code")).alias("items"), "n"))
        allowed = frequent.groupBy("items").agg(F.collect_list("code").alias("allowed"))
        # Out of a generator, the codes are worked out once for all their uses.
        codes = F.explode(F.array(F.array_intersect("rest", "allowed"))).alias("codes")
        left = join_dimension(held, allowed, "items", "inner").select("items", codes, "n")
        longer = left.select("items", "codes", "n", F.posexplode("codes").alias("i", "code")).where(F.col("i") + 1 < F.size("codes"))
        rest = F.slice("codes", F.col("i") + 2, F.size("codes"))
        held = longer.select(F.concat("items", F.array("code")).alias("items"), rest.alias("rest"), "n").groupBy("items", "rest").agg(F.sum("n").alias("n")).checkpoint()
    return found.where(F.size("items") >= 3).select(
        F.array_join("items", " ").alias("mo_codes"), F.size("items").alias("size"), "n")


def top_mo_codes_by_crime_type(reports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty codes of each crime code."""
    rows = reports.select("crm_cd", F.explode(tokens("mocodes")).alias("mo_code"))
    counts = count_by(rows.where(F.col("mo_code") != ""), "crm_cd", "mo_code")
    ranked = rank_within(counts, "crm_cd", [F.col("n").desc(), F.col("mo_code").asc()], k)
    return ranked.select("crm_cd", F.col("rank").cast("int"), "mo_code", "n")


def mo_code_communities(incidents: DataFrame, min_ratio: float = 0.2,
                        min_both: int = 10) -> DataFrame:
    """Communities of codes that tend to appear together: connected
    components of the pairs held by at least ``min_both`` rows and by at
    least ``min_ratio`` of the rows of the rarer code.  Codes without such
    a link are communities of their own."""
    # One scan: each row yields its codes (as pairs with an empty partner)
    # and its code pairs, counted in one aggregate.
    code_set = F.col("codes")
    items = F.concat(F.transform(code_set, lambda x: F.struct(x.alias("code_a"),
                                                              F.lit(None).cast("string").alias("code_b"))),
                     token_pairs(code_set))
    counted = count_by(mo_code_sets(incidents).select(F.explode(items).alias("p"))
                       .select("p.code_a", "p.code_b"), "code_a", "code_b")
    single = counted.where(F.col("code_b").isNull()).select(
        F.col("code_a").alias("mo_code"), F.col("n").alias("rows_with"))
    pairs = counted.where(F.col("code_b").isNotNull())
    ra = single.select(F.col("mo_code").alias("code_a"), F.col("rows_with").alias("ra"))
    rb = single.select(F.col("mo_code").alias("code_b"), F.col("rows_with").alias("rb"))
    links = (pairs.join(ra, "code_a").join(rb, "code_b")
             .where((F.col("n") >= min_both)
                    & (F.col("n") >= F.lit(min_ratio) * F.least("ra", "rb"))))
    comps = connected_components(links.select(F.col("code_a").alias("src"),
                                              F.col("code_b").alias("dst")))
    codes = single.select("mo_code")
    labelled = codes.join(comps.select(F.col("node").alias("mo_code"), "component"),
                          "mo_code", "left").select(
        "mo_code", F.coalesce("component", "mo_code").alias("community_id"))
    sizes = labelled.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return labelled.join(sizes, "community_id").select("mo_code", "community_id", "community_size")
