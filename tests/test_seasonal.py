"""The seasonal reports against their DuckDB reference queries."""

import pytest

from blotter import queries
from blotter.plans import seasonal_sql
from conftest import assert_matches_sql

CASES = [
    ("load_incidents", seasonal_sql.LOAD_INCIDENTS, False),
    ("top_crime_types", seasonal_sql.TOP_CRIME_TYPES, True),
    ("top_weapons", seasonal_sql.TOP_WEAPONS, True),
    ("incidents_by_hour", seasonal_sql.INCIDENTS_BY_HOUR, True),
    ("incidents_by_weekday", seasonal_sql.INCIDENTS_BY_WEEKDAY, True),
    ("incidents_by_weekday_as_written", seasonal_sql.INCIDENTS_BY_WEEKDAY_AS_WRITTEN, True),
    ("incidents_by_month", seasonal_sql.INCIDENTS_BY_MONTH, True),
    ("top_crimes_by_hour", seasonal_sql.TOP_CRIMES_BY_HOUR, True),
    ("top_crimes_by_month", seasonal_sql.TOP_CRIMES_BY_MONTH, True),
    ("top_weapons_by_hour", seasonal_sql.TOP_WEAPONS_BY_HOUR, True),
    ("top_weapons_by_month", seasonal_sql.TOP_WEAPONS_BY_MONTH, True),
    ("age_bands_by_month", seasonal_sql.AGE_BANDS_BY_MONTH, True),
    ("victim_sex_by_month", seasonal_sql.VICTIM_SEX_BY_MONTH, True),
    ("incident_features", seasonal_sql.INCIDENT_FEATURES, False),
    ("incident_preview", seasonal_sql.INCIDENT_PREVIEW, True),
]


@pytest.mark.parametrize("name,sql,in_order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, in_order):
    data_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(df, sql, data_dir, ordered=in_order)
