"""Reading export CSV files directly gives the same rows as parsing the
export lines."""

import pytest

from blotter.plans import jobs
from blotter.sources import export
from blotter.sources.csv_files import read_export_csv, read_export_lines, read_reports_csv
from blotter.tables import REPORT_COLUMNS
from conftest import normalise
from test_golden import HEADER, ROWS


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    (folder / "export.csv").write_text("\n".join([HEADER] + ROWS) + "\n")
    return str(folder)


@pytest.fixture(scope="module")
def golden_lines(spark):
    values = [HEADER] + ROWS
    return spark.createDataFrame([("golden.csv", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


def test_string_scan_equals_line_parser(spark, csv_dir, golden_lines):
    from_files = read_export_csv(spark, csv_dir)
    assert from_files.columns == REPORT_COLUMNS
    from_lines = export.csv_scan_strings(golden_lines).select(*REPORT_COLUMNS)
    assert normalise([tuple(r) for r in from_files.collect()]) == \
        normalise([tuple(r) for r in from_lines.collect()])


def test_inferred_scan_types(spark, csv_dir):
    df = read_export_csv(spark, csv_dir, infer=True)
    types = dict(df.dtypes)
    assert types["DR_NO"] == "int" and types["LAT"] == "double"
    assert types["AREA"] == "int"  # leading zeros are lost, as inference does
    assert df.count() == 11


def test_report_rows_and_raw_lines(spark, csv_dir):
    reports = read_reports_csv(spark, csv_dir)
    assert dict(reports.dtypes)["dr_no"] == "bigint" and reports.count() == 11
    lines = read_export_lines(spark, csv_dir)
    assert [tuple(r) for r in jobs.safest_areas_job(lines).collect()] == [
        ("AREA", 1), ("02", 3), ("03", 3), ("01", 5)]


def test_lines_are_numbered_over_all_parts_of_a_file(spark, tmp_path):
    lines = spark.range(1, 101).selectExpr("'0012' file_name", "id", "string(id) value").repartitionByRange(4, "id").sortWithinPartitions("id")
    lines.drop("id").write.partitionBy("file_name").text(str(tmp_path / "parts"))
    assert len(list(tmp_path.glob("parts/*/*.txt"))) > 1
    got = read_export_lines(spark, str(tmp_path / "parts")).collect()
    assert len(got) == 100 and all(r.file_name == "0012" and r.line_no == int(r.value) for r in got)
