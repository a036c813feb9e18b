"""Raw CSV export lines: quote-aware parsing into incident rows, the
all-string scan, type inference, and a plain comma split that ignores
quotes, for the compatibility jobs.

Parsing stays in Spark's regular-expression and array functions, so each
line is handled in generated code on the executor that read it; there is
no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.parallelism import spread
from blotter.sources.reports import CANONICAL_COLUMNS, canonical_columns
from blotter.tables import REPORT_COLUMNS

# Header of the export file, as its first line spells the 28 columns.
EXPORT_HEADER = [
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME",
    "Rpt Dist No", "Part 1-2", "Crm Cd", "Crm Cd Desc", "Mocodes", "Vict Age",
    "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc", "Weapon Used Cd",
    "Weapon Desc", "Status", "Status Desc", "Crm Cd 1", "Crm Cd 2", "Crm Cd 3",
    "Crm Cd 4", "LOCATION", "Cross Street", "LAT", "LON",
]
N_FIELDS = len(EXPORT_HEADER)

# One field, read after the comma that precedes it: a quoted field (to its
# closing quote, doubled quotes inside; or to the end of the line when it is
# never closed), else everything up to the next comma.  The repetitions are
# possessive, so a field of any length is matched without recursion.
_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|"(?:[^"]|"")*+$|[^,]*)'


def _unquote_expr(f: Column) -> Column:
    """Drop enclosing double quotes and undouble inner ones; empty is null."""
    inner = F.regexp_replace(F.substr(f, F.lit(2), F.length(f)), '"$', "")
    value = F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(value != F.lit(""), value)


def split_fields(line: Column) -> Column:
    """The fields of one export line, quotes honoured: a field opening with
    a double quote may hold commas and doubled quotes.  One trailing carriage
    return is dropped first.  Empty fields become null."""
    body = F.regexp_replace(line, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, _unquote_expr)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify and split every line.

    Columns: ``file_name``, ``line_no``, ``value``, ``fields`` (the parsed
    fields), ``outcome`` (``header``, ``accepted`` or ``rejected``) and
    ``reason`` (why a line was rejected).  A line is a header when its
    first field is ``DR_NO``; it is accepted when it has exactly 28 fields
    and its first field is all digits.
    """
    # The fields come out of a one-row generator: filters on them (accepted,
    # rejected) then stay above it instead of being pushed down into the
    # scan, so each line is split once, after the rows are spread.
    fields = F.explode(F.array(split_fields(F.col("value"))))
    parsed = spread(lines).select("file_name", "line_no", "value", fields.alias("fields"))
    first = F.col("fields")[0]
    n = F.size("fields")
    is_header = F.coalesce(first == F.lit("DR_NO"), F.lit(False))
    good_id = F.coalesce(first.rlike("^[0-9]+$"), F.lit(False))
    reason = (
        F.when(F.regexp_replace(F.col("value"), r"\s", "") == "", F.lit("empty line"))
        .when(n != N_FIELDS, F.concat(F.lit("expected 28 fields, found "), n.cast("string")))
        .when(~good_id, F.lit("report number is not all digits"))
    )
    outcome = (F.when(is_header, F.lit("header"))
               .when(reason.isNull(), F.lit("accepted"))
               .otherwise(F.lit("rejected")))
    return parsed.withColumn("outcome", outcome).withColumn(
        "reason", F.when(outcome == "rejected", reason))


def export_strings(parsed: DataFrame) -> DataFrame:
    """Accepted lines as 28 nullable string columns plus ``file_name`` and
    ``line_no``; column names are the export header in lower case with
    spaces and hyphens as underscores."""
    acc = parsed.where(F.col("outcome") == "accepted")
    return acc.select("file_name", "line_no",
                      *[F.col("fields")[i].alias(REPORT_COLUMNS[i]) for i in range(N_FIELDS)])


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected ones (headers are dropped, not rejected) of parsed or classified
    lines, with their reason."""
    return (lines.where(F.col("outcome") == "rejected")
            .select("file_name", "line_no", "value", "reason"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome``: accepted ones as canonical incident
    columns, others with their text (``value``) and, if rejected, the
    ``reason``.  Each line is parsed once."""
    parsed = parse_export_lines(lines)
    accepted = F.col("outcome") == "accepted"
    strings = parsed.select("file_name", "line_no", "outcome", "reason", F.when(~accepted, F.col("value")).alias("value"),
                            *[F.when(accepted, F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(REPORT_COLUMNS)])
    return strings.select("file_name", "line_no", *_canonical(), "value", "reason", "outcome")


def _canonical() -> list[Column]:
    c = F.col
    return canonical_columns(
        c("dr_no").try_cast("long"), c("date_rptd"), c("date_occ"), c("time_occ"),
        c("area"), c("area_name"), c("crm_cd_desc"), c("mocodes"), c("vict_age"),
        c("vict_sex"), c("weapon_used_cd"), c("weapon_desc"),
    )


def canonical_from_strings(strings: DataFrame) -> DataFrame:
    """Canonical incident columns from the all-string export columns."""
    return strings.select("file_name", "line_no", *_canonical())


def ingest_export_lines(lines: DataFrame) -> DataFrame:
    """Accepted export lines as canonical incident rows, keyed by file and line."""
    return canonical_from_strings(export_strings(parse_export_lines(lines)))


def incidents_from_lines(lines: DataFrame) -> DataFrame:
    """The canonical incident table of the accepted export lines."""
    return ingest_export_lines(lines).select(*CANONICAL_COLUMNS)


def csv_scan_strings(lines: DataFrame) -> DataFrame:
    """The export read with its header into 28 string columns."""
    return export_strings(parse_export_lines(lines))


# Bits recording which kinds of value a column holds.
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _TEXT = 1, 2, 4, 8, 16


def _kind_bit(v: Column) -> Column:
    """The narrowest kind of one text value, as a bit (null for null).

    Regular expressions pick the candidates first: a failed cast is far
    costlier than a pattern test, and most text is not numeric.
    """
    integral = v.rlike(r"^[+-]?[0-9]{1,19}$")
    whole = F.when(integral, v.try_cast("long"))
    decimal = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return (F.when(v.isNull(), F.lit(None))
            .when(whole.between(-(2 ** 31), 2 ** 31 - 1), F.lit(_INT))
            .when(whole.isNotNull(), F.lit(_BIGINT))
            .when(decimal & F.when(decimal, v.try_cast("double")).isNotNull(), F.lit(_DOUBLE))
            .when(F.lower(v).isin("true", "false"), F.lit(_BOOLEAN))
            .otherwise(F.lit(_TEXT)))


def _kind(bits: int | None) -> T.DataType:
    if not bits or bits & _TEXT or (bits & _BOOLEAN and bits != _BOOLEAN):
        return T.StringType()
    if bits == _BOOLEAN:
        return T.BooleanType()
    if bits & _DOUBLE:
        return T.DoubleType()
    if bits & _BIGINT:
        return T.LongType()
    return T.IntegerType()


def infer_types(strings: DataFrame, columns: list[str]) -> dict[str, T.DataType]:
    """Narrowest type of each column that holds all its non-null values:
    int, then bigint, then double; boolean when every value is true or
    false; else string.

    One aggregate pass: each column folds the kinds of its values into a
    bitmask with ``bit_or``; the result is one small row.
    """
    row = strings.agg(*[F.bit_or(_kind_bit(F.col(c))).alias(c) for c in columns]).first()
    return {c: _kind(row[c]) for c in columns}


def csv_scan_inferred(lines: DataFrame) -> DataFrame:
    """The export read with its header, column types inferred from the
    values (leading zeros are lost where a column becomes numeric)."""
    strings = csv_scan_strings(lines)
    types = infer_types(strings, REPORT_COLUMNS)
    return strings.select(
        "file_name", "line_no",
        *[F.col(c).cast(types[c]).alias(h) if types[c] != T.StringType() else F.col(c).alias(h)
          for c, h in zip(REPORT_COLUMNS, EXPORT_HEADER)])


def raw_fields(lines: DataFrame, fields: dict[str, int]) -> DataFrame:
    """For each ``name: index``, field ``index`` (0-based) of every line split
    at each comma, quotes ignored, as a plain string split does: trailing
    empty fields are dropped, and a line without that field gives no row.
    Headers count.  Rows: ``list`` (the name) and ``field_value``.

    Each line is split once, and the picked fields come out of a generator,
    so the split is not repeated by a filter.
    """
    parts = F.split(F.rtrim(F.col("value"), F.lit(",")), ",", -1)
    picked = F.array(*[F.struct(F.lit(name).alias("list"), F.get(parts, F.lit(i)).alias("field_value"))
                       for name, i in fields.items()])
    present = F.filter(picked, lambda x: x["field_value"].isNotNull())
    return spread(lines).select(F.explode(present).alias("f")).select("f.list", "f.field_value")


def raw_field(lines: DataFrame, index: int, name: str = "field_value") -> DataFrame:
    """Field ``index`` of every line, as ``raw_fields`` takes it."""
    return raw_fields(lines, {"field": index}).select(F.col("field_value").alias(name))
