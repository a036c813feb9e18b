"""Names and declared schemas of the stored tables, and their readers.

Tables are read with their declared schema (no inference), so a scan
never needs an extra pass and every column keeps its text form.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORTS = "incident_reports"
LINES = "incident_lines"
STATUS_UPDATES = "status_updates"
POLICE_AREAS = "police_areas"
CRIME_TYPES = "crime_types"
WEAPON_TYPES = "weapon_types"
MO_DICTIONARY = "mo_dictionary"
PREMISES = "premises"

# The 28 columns of the export, in file order, as stored in incident_reports.
REPORT_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age",
    "vict_sex", "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd",
    "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
    "crm_cd_4", "location", "cross_street", "lat", "lon",
]

REPORT_SCHEMA = T.StructType(
    [T.StructField("dr_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS[1:-2]]
    + [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

STATUS_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("dr_no", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_desc", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def _code_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


CODE_TABLE_SCHEMAS = {
    POLICE_AREAS: _code_schema("area", "area_name", "bureau"),
    CRIME_TYPES: _code_schema("crm_cd", "crm_cd_desc", "part_1_2"),
    WEAPON_TYPES: _code_schema("weapon_used_cd", "weapon_desc"),
    MO_DICTIONARY: _code_schema("mo_code", "mo_desc"),
    PREMISES: _code_schema("premis_cd", "premis_desc"),
}

SCHEMAS = {
    REPORTS: REPORT_SCHEMA,
    LINES: LINE_SCHEMA,
    STATUS_UPDATES: STATUS_UPDATE_SCHEMA,
    **CODE_TABLE_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORTS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def read_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATUS_UPDATES)
