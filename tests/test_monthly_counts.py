"""Stored monthly counts against a full recount, and after repeated or broken runs."""

import pytest

from blotter import queries
from blotter.plans import monthly_counts
from blotter.plans.monthly_counts_sql import MONTHLY_COUNTS_REFRESH
from conftest import assert_matches_sql

SCHEMA = "incident_id long, area_code string, occurred_date date, file_name string, line_no long"


def _incidents(spark, *rows):
    table = spark.createDataFrame([(*r, "f", i) if len(r) == 3 else r for i, r in enumerate(rows)], SCHEMA.replace(" date,", " string,"))
    return table.withColumn("occurred_date", table.occurred_date.cast("date"))


def _counts(spark, path):
    return {tuple(r)[:2]: tuple(r)[2:] for r in monthly_counts.monthly_counts(spark, path).collect()}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_counts_equal_a_full_recount(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(queries.monthly_counts_refresh(spark, data_dir), MONTHLY_COUNTS_REFRESH, data_dir)


def test_an_export_moves_its_own_reports_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    monthly_counts.store_monthly_counts(_incidents(
        spark, (1, "01", "2021-01-05"), (1, "01", "2021-01-05"), (1, "02", "2020-01-01"), (2, "01", "2021-01-09"),
        (3, "01", None), (4, "03", "2021-02-01")), path)
    assert _counts(spark, path) == {("01", "2021-01"): (0, 2, 0, 2), ("03", "2021-02"): (0, 1, 0, 1)}
    # Report 1 moves, and its last line counts; 4 loses its date; 5 is new; 2 stays.
    export = _incidents(
        spark, (1, "09", "2021-01-05", "b", 9), (1, "02", "2021-01-05", "b", 10), (1, "09", "2021-01-05", "a", 99),
        (4, "03", None, "b", 1), (5, "01", "2021-01-31", "b", 2), (None, "01", "2021-01-31", "b", 3), (2, "01", "2021-01-01", "b", 4))
    # A run that ends between storing the moves and the counts leaves no trace.
    with monkeypatch.context() as broken:
        broken.setattr(monthly_counts, "PLACE", ["no such column"])
        with pytest.raises(Exception, match="no such column"):
            monthly_counts.refresh_monthly_counts(export, path)
    monthly_counts.refresh_monthly_counts(export, path)
    want = {("01", "2021-01"): (2, 1, 1, 2), ("02", "2021-01"): (0, 1, 0, 1), ("03", "2021-02"): (1, 0, 1, 0)}
    assert _counts(spark, path) == want
    monthly_counts.refresh_monthly_counts(export, path)
    assert _counts(spark, path) == {("01", "2021-01"): (2, 0, 0, 2), ("02", "2021-01"): (1, 0, 0, 1)}
    monthly_counts.refresh_monthly_counts(_incidents(spark, (4, "03", "2021-02-02")), path)
    assert _counts(spark, path)[("03", "2021-02")] == (0, 1, 0, 1)
