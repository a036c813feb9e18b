"""Multi-valued text fields: token rows, token counts and token pairs.

Splitting and pair generation use Spark's array functions and
higher-order functions, so they run inside generated code; the pairs of a
row are bounded by that row's own token list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(text: Column | str, sep: str = " ") -> Column:
    """Every token of ``text`` split at each single ``sep``; a doubled or
    trailing separator yields an empty token; null text gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, sep, -1)


def distinct_nonempty_tokens(text: Column | str, sep: str = " ") -> Column:
    """The sorted set of non-empty tokens of ``text``."""
    return F.array_sort(F.array_distinct(F.filter(tokens(text, sep), lambda x: x != F.lit(""))))


def explode_tokens(df: DataFrame, id_col: str, text: str, out: str = "token",
                   sep: str = " ", id_alias: str | None = None) -> DataFrame:
    """One row per (id, token); null lists give no rows."""
    return df.select(F.col(id_col).alias(id_alias or id_col),
                     F.explode(tokens(text, sep)).alias(out))


def token_pairs(token_set: Column) -> Column:
    """Every unordered pair ``(a, b)`` with ``a < b`` of a sorted,
    distinct token array, as an array of structs."""
    indexed = F.transform(token_set, lambda x, i: F.struct(x.alias("a"), i.alias("i")))
    return F.flatten(F.transform(
        indexed,
        lambda e: F.transform(
            F.slice(token_set, e["i"] + 2, F.greatest(F.size(token_set) - e["i"] - 1, F.lit(0))),
            lambda y: F.struct(e["a"].alias("code_a"), y.alias("code_b")),
        ),
    ))
