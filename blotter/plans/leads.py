"""Leads for open cases: solved cases with a similar modus operandi.

Two sets of MO codes that are alike enough share several codes, and some of these
are among the rarest of both.  So each set is filed under every three of its rarest
codes (two, if similar sets may share no more), just as many codes as the wanted
similarity asks for, and only sets that meet there are compared.  Cases with the same
codes are compared once, as one set.

Most cases have a lead that is much more alike than the least wanted.  So the search
begins with equal sets and goes down in steps, each for the cases still without a
lead: the more alike two sets are, the fewer places they have to be filed in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_dimension
from blotter.operators.tokens import distinct_nonempty_tokens, token_pairs
from blotter.plans.status import latest_updates
from blotter.workspace import work_root

#: Similarities at which leads are looked for before the least wanted one.
STEPS = (0.75, 0.6)


def _cases(reports: DataFrame, updates: DataFrame, min_codes: int) -> DataFrame:
    """Each open or solved report number with its crime code, status and MO codes."""
    cases = reports.groupBy("dr_no").agg(
        F.min("crm_cd").alias("crm_cd"), F.min("status").alias("stored"),
        distinct_nonempty_tokens(F.concat_ws(" ", F.collect_set("mocodes"))).alias("codes"))
    latest = latest_updates(updates).select("dr_no", F.col("status").alias("updated"), F.col("update_id").isNotNull().alias("known"))
    status = F.when(F.col("known"), F.col("updated")).otherwise(F.col("stored"))
    known = cases.where((F.size("codes") >= min_codes) & F.col("crm_cd").isNotNull()).join(latest, "dr_no", "left")
    return known.select("dr_no", "crm_cd", status.alias("status"), "codes").where(F.col("status").isin("IC", "AA", "JA"))


def _numbered(sets: DataFrame) -> DataFrame:
    """``sets`` with ``ordered``: numbers for the codes, from the rarest to the most
    frequent."""
    codes = sets.select("codes", F.explode("codes").alias("code"))
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "code")
    numbers = counts.select("code", F.monotonically_increasing_id().alias("number")).checkpoint()
    keyed = sets.select("crm_cd", "codes", F.explode("codes").alias("code"))
    ordered = join_dimension(keyed, numbers, "code").groupBy("crm_cd", "codes").agg(F.array_sort(F.collect_list("number")).alias("ordered"))
    return sets.join(ordered, ["crm_cd", "codes"])


def _least_shared(n: Column, other: Column, similarity: float) -> Column:
    """How many codes similar sets of these sizes share at least."""
    return F.ceil((n + other) * (similarity / (1 + similarity)) - 1e-9)


def _filed(sets: DataFrame, similarity: float, min_codes: int, together: int) -> DataFrame:
    """Each set once for every `together` of its rarest codes: ``key`` stands for
    these, and ``after`` says how many codes of the set follow them."""
    n = F.size("ordered")
    # Of n codes, at least so many occur in a similar set of the smallest size.
    least = _least_shared(n, F.greatest(F.lit(min_codes), F.ceil(n * similarity - 1e-9)), similarity)
    pairs = F.explode(token_pairs(F.slice("ordered", 1, (n - least + together).cast("int")))).alias("pair")
    filed = sets.select("*", pairs)
    last = F.array_position("ordered", F.col("pair.code_b")).cast("int")
    if together == 2:
        return filed.select(*sets.columns, F.xxhash64("pair.code_a", "pair.code_b").alias("key"), (n - last).alias("after"))
    # The third code follows the second one.
    rest = F.slice("ordered", last + 1, F.greatest((n - least + together).cast("int") - last, F.lit(0)))
    third = filed.select(*sets.columns, "pair", last.alias("last"), F.posexplode(rest).alias("i", "code_c"))
    return third.select(*sets.columns, F.xxhash64("pair.code_a", "pair.code_b", "code_c").alias("key"), (n - F.col("last") - F.col("i") - 1).alias("after"))


def _best(wanted: DataFrame, offered: DataFrame, similarity: float, min_codes: int) -> DataFrame:
    """For each wanted set with an offered one of at least `similarity`: ``id`` and
    ``best``, the most similar one."""
    together = min(3, math.ceil(2 * min_codes * similarity / (1 + similarity) - 1e-9))
    left = _filed(wanted.select("id", "crm_cd", "ordered"), similarity, min_codes, together)
    right = _filed(offered.select("crm_cd", "ordered", "solved"), similarity, min_codes, together)
    right = right.select("crm_cd", "key", F.col("ordered").alias("other"), F.col("after").alias("other_after"), "solved")
    # Both sides are large, so neither is broadcast; a key that very many sets
    # hold is divided among tasks.
    n, m = F.size("ordered"), F.size("other")
    # Where sets meet under the first codes they share, the rest must follow.
    possible = together + F.least("after", "other_after") >= _least_shared(n, m, similarity)
    met = left.hint("merge").join(right, ["crm_cd", "key"]).where(possible)
    shared = F.size(F.array_intersect("ordered", "other"))
    compared = met.select("id", "solved", shared.alias("shared"), (n + m).alias("sizes"))
    compared = compared.select("id", "solved", "shared", (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"))
    return compared.where(F.col("similarity") >= similarity).groupBy("id").agg(
        F.min(F.struct((-F.col("similarity")).alias("s"), (-F.col("shared")).alias("n"), "solved")).alias("best"))


def mo_leads_for_open_cases(reports: DataFrame, updates: DataFrame, similarity: float = 0.5, min_codes: int = 4) -> DataFrame:
    """For each open case, the solved case of the same crime code that shares the
    largest part of both cases' MO codes: ``dr_no``, ``lead_dr_no``, ``shared`` and
    ``similarity``.

    Open cases without a solved one of at least `similarity` have no row, nor do
    cases with fewer than `min_codes` codes.  Ties go to more shared codes, then to
    the smaller number.  Similar cases must share at least two codes under the given
    limits.
    """
    if 2 * min_codes * similarity / (1 + similarity) <= 1:
        raise ValueError("similar cases must share at least two codes: raise similarity or min_codes")
    work_root(reports.sparkSession)
    cases = _cases(reports, updates, min_codes).checkpoint()
    is_open = F.col("status") == "IC"
    sets = _numbered(cases.groupBy("crm_cd", "codes").agg(
        F.max(is_open).alias("open"), F.min(F.when(~is_open, F.col("dr_no"))).alias("solved")))
    sets = sets.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    offered = sets.where("solved is not null")
    equal = F.struct(F.lit(-1.0).alias("s"), (-F.size("codes")).alias("n"), "solved").alias("best")
    found = offered.where("open").select("id", equal)
    wanted = sets.where("open and solved is null")
    for step in [s for s in STEPS if s > similarity] + [similarity]:
        best = _best(wanted, offered, step, min_codes).checkpoint()
        found = found.unionByName(best)
        wanted = wanted.join(best, "id", "left_anti")
    leads = sets.select("id", "crm_cd", "codes").join(found, "id")
    return cases.where(is_open).join(leads, ["crm_cd", "codes"]).select(
        "dr_no", F.col("best.solved").alias("lead_dr_no"), (-F.col("best.n")).alias("shared"), (-F.col("best.s")).alias("similarity"))
