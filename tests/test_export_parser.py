"""The export-line parser against Python's csv writer: random fields with
commas, double quotes, doubled quotes, spaces and empties must come back
exactly (empty fields as null)."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.sources.export import split_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"0$&Ñ')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def render(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=200, max_size=200))
def test_parser_round_trips_csv_writer(spark, rows):
    lines = [render(r) for r in rows]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("value")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        want = [f if f != "" else None for f in fields]
        # A single empty field renders as a quoted empty string.
        if fields == [""]:
            want = [None]
        assert got[i] == want, (lines[i], got[i], want)


def test_carriage_return_and_unterminated_quote(spark):
    df = spark.createDataFrame([('a,"b,c"\r',), ('x,"never closed, y',)], "value string")
    got = [r["f"] for r in df.select(split_fields(F.col("value")).alias("f")).collect()]
    assert got == [["a", "b,c"], ["x", "never closed, y"]]
