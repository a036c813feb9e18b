"""Scalar column expressions: integer parsing, buckets and predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_or_null(text: Column | str) -> Column:
    """The text as an int when it is all ASCII digits, else null."""
    t = _c(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def signed_int_or_null(text: Column | str) -> Column:
    """The text as an int when it is digits with an optional leading minus."""
    t = _c(text)
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("int"))


def time_hhmm(text: Column | str) -> Column:
    """24-hour ``HHMM`` time as an integer: 0 for a missing time, null
    for text that is not all digits."""
    t = _c(text)
    return F.when(t.isNull(), F.lit(0)).otherwise(digits_or_null(t))


def hour_of(hhmm: Column | str) -> Column:
    """Hour of an ``HHMM`` integer: integer division by 100, null for null."""
    return truncated_div(_c(hhmm), F.lit(100)).cast("int")


# Age band labels and their lower bounds; upper bounds are exclusive.
AGE_BANDS = ("<18", "18-25", "25-40", "40-60", ">=60")
AGE_EDGES = (18, 25, 40, 60)


def age_band(age: Column | str, edges: Sequence[int] = AGE_EDGES,
             labels: Sequence[str] = AGE_BANDS) -> Column:
    """Band of an age: ``labels[i]`` for ``edges[i-1] <= age < edges[i]``."""
    a = _c(age)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(a < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def is_sex(sex: Column | str, *values: str) -> Column:
    """Exact, case-sensitive, untrimmed match; false (not null) for null."""
    values = values or ("F", "M")
    return F.coalesce(_c(sex).isin(*values), F.lit(False))


def has_age(age: Column | str) -> Column:
    """A recorded person victim: age above 0 (null ages are left out)."""
    return _c(age) > F.lit(0)


def has_weapon(weapon_desc: Column | str) -> Column:
    """A recorded weapon: not null and not the no-weapon sentinel ``None``."""
    w = _c(weapon_desc)
    return w.isNotNull() & (w != F.lit("None"))


def truncated_div(num: Column, den: Column) -> Column:
    """``num div den`` as a bigint, truncated toward zero as JVM integer
    division is; null when ``den`` is 0 or null (never raises)."""
    return F.call_function("div", num.cast("long"), F.nullif(den.cast("long"), F.lit(0)))


def truncated_pct(part: Column, total: Column) -> Column:
    """``100 * part div total``, truncated toward zero; null when total is 0."""
    return truncated_div(F.lit(100) * part.cast("long"), total)


def normalise_location(loc: Column | str) -> Column:
    """Address key: trimmed, inner white space collapsed, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(_c(loc), r"\s+", " ")))
