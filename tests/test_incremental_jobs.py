"""Jobs that store tables: what they store, and what later runs change."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import queries
from blotter.__main__ import main
from blotter.plans import jobs, places, status
from blotter.sources import export
from blotter.streaming import jobs as streams
from blotter.streaming import jobs_sql
from blotter.tables import REPORTS, STATUS_UPDATES, read_reports, read_status_updates, read_table, table_path
from conftest import duck_rows, normalise
from test_golden import HEADER, ROWS


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("end", ['"', ""])
def test_a_very_long_quoted_field_is_one_field(spark, end):
    # Made-up line: a quoted field of 100,000 characters, closed or not.
    long = '1,"' + 'a,""b' * 20_000 + end
    lines = spark.createDataFrame([("f", 1, long), ("f", 2, ROWS[0])], "file_name string, line_no long, value string")
    got = {r.line_no: r for r in export.parse_export_lines(lines).collect()}
    assert got[1].outcome == "rejected" and len(got[1].fields) == 2 and len(got[1].fields[1]) > 70_000
    assert got[2].outcome == "accepted"


def test_every_held_out_report_gets_a_crime_code(spark, sf_small):
    want = {r[0] for r in duck_rows("SELECT DISTINCT dr_no FROM incident_reports WHERE mocodes IS NOT NULL AND dr_no % 10 = 0", sf_small)}
    got = [r.dr_no for r in queries.crime_code_from_mo_classifier(spark, sf_small).collect()]
    assert set(got) == want and len(got) == len(want)


def test_top_series_see_files_added_later(spark, sf_small, tmp_path):
    folder = tmp_path / f"{REPORTS}.parquet"
    folder.mkdir()
    shutil.copy(table_path(sf_small, REPORTS), folder / "a.parquet")
    once = sum(r.n for r in queries.top_crimes_by_hour(spark, str(tmp_path)).collect())
    shutil.copy(table_path(sf_small, REPORTS), folder / "b.parquet")
    assert sum(r.n for r in queries.top_crimes_by_hour(spark, str(tmp_path)).collect()) == 2 * once


def test_links_of_a_busy_address_grow_with_its_reports(spark):
    rows = [(i, "1 MAIN ST", f"01/{1 + i % 28:02d}/2023 12:00:00 AM") for i in range(3000)]
    reports = spark.createDataFrame(rows, "dr_no long, location string, date_occ string")
    assert places.neighbour_links(reports).count() < 3000
    series = places.linked_incident_series(reports).collect()
    assert len(series) == 3000 and {r.series_id for r in series} == {0}


def _deliver(source, data_dir, table, parts, order):
    rows = pq.read_table(table_path(data_dir, table))
    step = -(-rows.num_rows // parts)
    for k, i in enumerate(order):
        path = os.path.join(source, f"part-{i}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))  # files are taken by age


def test_hourly_counts_do_not_depend_on_arrival_order_or_reruns(spark, sf_small, tmp_path):
    want = normalise(duck_rows(jobs_sql.STREAM_STATUS_CHANGE_COUNTS, sf_small))
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    _deliver(str(source), sf_small, STATUS_UPDATES, 4, [3, 2, 1, 0])
    for _ in range(2):
        assert _rows(streams.stream_status_change_counts(spark, str(source), work, max_files_per_trigger=1)) == want


def test_daily_counts_have_one_row_per_key_across_restarts(spark, sf_small, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    for part in ([0, 1], [2, 3]):
        _deliver(str(source), sf_small, REPORTS, 4, part)
        table = streams.stream_area_daily_counts(spark, str(source), work, max_files_per_trigger=1)
    assert _rows(table) == normalise(duck_rows(jobs_sql.STREAM_AREA_DAILY_COUNTS, sf_small))
    assert table.count() == table.select("area_code", "reported_date").distinct().count()


def test_merging_a_batch_gives_the_whole_history_and_twice_changes_nothing(spark, odd_dir):
    updates = read_status_updates(spark, odd_dir)
    merged = queries.status_history_merge(spark, odd_dir)
    whole = _rows(status.status_history(updates))
    assert _rows(merged.drop("change")) == whole
    assert {r.change for r in merged.select("change").distinct().collect()} >= {"added", "kept"}
    batch = updates.where(F.col("received_at") >= status.utc_instant(queries.dt.datetime(2024, 1, 1)))
    assert _rows(status.merge_status_history(merged.drop("change"), batch)) == whole


def test_validation_stores_whole_rows(spark, odd_dir, tmp_path):
    reports = read_reports(spark, odd_dir)
    broken = jobs.validate_job(spark, reports, read_table(spark, odd_dir, "police_areas"), read_table(spark, odd_dir, "crime_types"), str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "checked"))
    assert stored.count() == reports.count() and set(reports.columns) <= set(stored.columns)
    assert broken.count() == stored.where("clean = 'false'").agg(F.sum(F.size("broken"))).first()[0]
    assert spark.read.parquet(str(tmp_path / "clean")).count() == stored.where("clean = 'true'").count()


def test_unknown_updates_are_rejected_once(spark, odd_dir):
    rejected = status.unknown_report_updates(read_reports(spark, odd_dir), read_status_updates(spark, odd_dir))
    assert rejected.count() == rejected.select("update_id").distinct().count() > 0


def test_from_export_files_to_a_ranking(spark, tmp_path, capsys):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, *ROWS, "cut short"]) + "\n")
    got = {r.outcome: r for r in jobs.load_files_job(spark, str(folder), str(tmp_path / "out")).collect()}
    assert (got["header"].lines, got["accepted"].lines, got["rejected"].last_line) == (1, len(ROWS), len(ROWS) + 2)
    assert "most frequent crime types" in capsys.readouterr().out
    main(["load", str(folder), "--out", str(tmp_path / "tables")])
    assert queries.top_crime_types(spark, str(tmp_path / "tables")).count() > 0


def test_lists_are_printed(spark, sf_small, capsys):
    rows = queries.safest_areas_job(spark, sf_small).count()
    assert len(capsys.readouterr().out.splitlines()) == rows + 1
