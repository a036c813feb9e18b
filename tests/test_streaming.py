"""The streaming jobs: their final tables equal the batch answer, and a
stream stopped part-way and restarted on the same checkpoint neither
loses nor repeats input."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from blotter import queries
from blotter.sources import export_sql
from blotter.streaming import jobs, jobs_sql
from blotter.streaming.sinks import batch_writer, read_upserted, upsert_writer
from blotter.tables import LINES, REPORTS, STATUS_UPDATES, table_path
from conftest import assert_matches_sql, duck_rows, normalise

CASES = [
    ("stream_current_status", jobs_sql.STREAM_CURRENT_STATUS),
    ("stream_export_ingest", export_sql.INGEST_EXPORT_LINES),
    ("stream_status_change_counts", jobs_sql.STREAM_STATUS_CHANGE_COUNTS),
    ("stream_quiet_cases", jobs_sql.STREAM_QUIET_CASES),
    ("stream_status_change_bursts", jobs_sql.STREAM_STATUS_CHANGE_BURSTS),
    ("stream_area_daily_counts", jobs_sql.STREAM_AREA_DAILY_COUNTS),
    ("stream_mo_code_counts", jobs_sql.STREAM_MO_CODE_COUNTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_final_table_matches_batch(spark, odd_dir, name, sql):
    df = getattr(queries, name)(spark, odd_dir)
    assert_matches_sql(df, sql, odd_dir)


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Write the table's rows, in stored order, as ``parts`` files."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


RESTART_CASES = [
    (jobs.stream_current_status, STATUS_UPDATES, jobs_sql.STREAM_CURRENT_STATUS),
    (jobs.stream_export_ingest, LINES, export_sql.INGEST_EXPORT_LINES),
    (jobs.stream_area_daily_counts, REPORTS, jobs_sql.STREAM_AREA_DAILY_COUNTS),
    (jobs.stream_mo_code_counts, REPORTS, jobs_sql.STREAM_MO_CODE_COUNTS),
    (jobs.stream_status_change_counts, STATUS_UPDATES, jobs_sql.STREAM_STATUS_CHANGE_COUNTS),
    (jobs.stream_quiet_cases, STATUS_UPDATES, jobs_sql.STREAM_QUIET_CASES),
    (jobs.stream_status_change_bursts, STATUS_UPDATES, jobs_sql.STREAM_STATUS_CHANGE_BURSTS),
]
CLOSED_FEEDS = [c[0] for c in RESTART_CASES[-3:]]


def _crash_while_writing(work):
    """Leave the job as a crash does that comes when the last batch's old rows are
    gone and its new ones aren't in place: without these rows and without the note
    that the batch is done."""
    commits = [p for p in (work / "checkpoint" / "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.rename(work / "commit-before-the-crash")
    last.with_name(f".{last.name}.crc").rename(work / "checksum-before-the-crash")
    for i, folder in enumerate(work.glob(f"table/**/batch_id={last.name}")):
        folder.rename(work / f"rows-before-the-crash-{i}")


@pytest.mark.parametrize("run,table,sql", RESTART_CASES, ids=[c[0].__name__ for c in RESTART_CASES])
def test_restart_after_a_crash_neither_loses_nor_repeats(spark, sf_small, tmp_path, run, table, sql):
    staged = tmp_path / "all"
    staged.mkdir()
    files = _split(table_path(sf_small, table), str(staged), 4)
    source = tmp_path / "source"
    source.mkdir()
    work = tmp_path / "work"
    # First run sees half of the files, in two micro-batches.
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    more_to_come = {"closed": False} if run in CLOSED_FEEDS else {}
    early = run(spark, str(source), str(work), max_files_per_trigger=1, **more_to_come).collect()
    assert (run in CLOSED_FEEDS) != bool(early)
    _crash_while_writing(work)
    # The rest arrive; the job restarts on the same checkpoint.
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    want = normalise(duck_rows(sql, sf_small))
    for _ in range(2):
        assert normalise([tuple(r) for r in run(spark, str(source), str(work), max_files_per_trigger=1).collect()]) == want


def test_ingest_keeps_less_than_the_text_of_a_batch(spark, sf_small, tmp_path, monkeypatch):
    kept = []

    def measured_writer(path):
        write = batch_writer(path)

        def measured(batch, batch_id):
            write(batch, batch_id)
            kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return measured

    before = sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    monkeypatch.setattr(jobs, "batch_writer", measured_writer)
    source = table_path(sf_small, LINES)
    jobs.stream_export_ingest(spark, source, str(tmp_path / "work"))
    text = sum(len(v) for v in pq.read_table(source)["value"].to_pylist())
    assert len(kept) == 2 and 0 < max(kept) - before < text


def test_a_current_table_goes_on_from_its_last_whole_copy(spark, tmp_path):
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])
    path = str(tmp_path / "table")
    write = upsert_writer(path, schema, ["key"], every=2)
    for i, rows in enumerate([[(1, "a"), (2, "a")], [(2, "b"), (None, "b")], [(1, None)], [(3, "d")], [(None, "e")]]):
        write(spark.createDataFrame(rows, schema), i)
    assert len(list((tmp_path / "table" / "tables").iterdir())) == 2
    assert {tuple(r) for r in read_upserted(spark, path, schema, ["key"]).collect()} == {(1, None), (2, "b"), (3, "d"), (None, "e")}


def test_empty_source_gives_empty_tables(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    assert jobs.stream_mo_code_counts(spark, str(source), str(tmp_path / "a")).count() == 0
    assert jobs.stream_status_change_counts(spark, str(source), str(tmp_path / "b")).count() == 0
    assert jobs.stream_current_status(spark, str(source), str(tmp_path / "c")).count() == 0
