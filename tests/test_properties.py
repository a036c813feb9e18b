"""Queries without a single fixed answer, checked against brute force,
exact round trips, or the error bounds they promise."""

import math
from collections import Counter, defaultdict

import pytest

from blotter import queries
from blotter.operators.graph import connected_components
from blotter.plans import mo_codes_sql, models, places_sql, seasonal
from blotter.plans.seasonal import SEASONAL_REPORTS
from blotter.tables import read_reports
from conftest import duck_rows, normalise


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_long_chain_and_star(spark):
    # A 300-node path (long diameter), a star, and a separate pair.
    edges = [(i, i + 1) for i in range(1000, 1299)] + [(5, j) for j in range(6, 60)] + [(900, 901)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find_components(edges)


def test_linked_incident_series_matches_union_find(spark, odd_dir):
    pairs = duck_rows(places_sql.LINKED_INCIDENT_PAIRS, odd_dir)
    want = _union_find_components([(a, b) for a, b, _, _ in pairs])
    sizes = Counter(want.values())
    got = queries.linked_incident_series(spark, odd_dir).collect()
    assert {r["dr_no"]: r["series_id"] for r in got} == want
    assert all(r["series_size"] == sizes[r["series_id"]] for r in got)


def test_mo_code_communities_matches_union_find(spark, sf_mid):
    sets = [set(t for t in s.split(" ") if t) for (s,) in duck_rows(
        "SELECT mocodes FROM incident_reports WHERE mocodes IS NOT NULL", sf_mid)]
    rows_with, both = Counter(), Counter()
    for s in sets:
        rows_with.update(s)
        codes = sorted(s)
        for i, a in enumerate(codes):
            for b in codes[i + 1:]:
                both[(a, b)] += 1
    links = [(a, b) for (a, b), n in both.items()
             if n >= 10 and n >= 0.2 * min(rows_with[a], rows_with[b])]
    comp = _union_find_components(links)
    want = {c: comp.get(c, c) for c in rows_with}
    sizes = Counter(want.values())
    got = queries.mo_code_communities(spark, sf_mid).collect()
    assert {r["mo_code"]: r["community_id"] for r in got} == want
    assert all(r["community_size"] == sizes[r["community_id"]] for r in got)


def test_geo_hotspots_are_a_kmeans_fixed_point(spark, sf_mid):
    clusters = queries.geo_hotspot_clusters(spark, sf_mid).collect()
    assert len(clusters) == 25
    centers = {r["cluster_id"]: (r["center_lat"], r["center_lon"]) for r in clusters}
    ids = sorted(centers)
    points = duck_rows("SELECT DISTINCT dr_no, lat, lon FROM incident_reports WHERE lat IS NOT NULL "
                       "AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)", sf_mid)
    members = defaultdict(list)
    for _, lat, lon in points:
        best = min(ids, key=lambda c: ((lat - centers[c][0]) ** 2 + (lon - centers[c][1]) ** 2, c))
        members[best].append((lat, lon))
    for r in clusters:
        pts = members[r["cluster_id"]]
        assert len(pts) == r["points"] > 0
        for i, key in enumerate(("center_lat", "center_lon")):
            mean = sum(p[i] for p in pts) / len(pts)
            assert abs(r[key] - mean) <= 1e-6 * abs(mean)


def test_approx_distinct_locations_within_bounds(spark, sf_mid):
    exact = dict(duck_rows(
        "SELECT area, count(DISTINCT upper(trim(regexp_replace(location, '\\s+', ' ', 'g')))) "
        "FROM incident_reports GROUP BY area", sf_mid))
    for r in queries.approx_distinct_locations_by_area(spark, sf_mid).collect():
        n = exact[r["area_code"]]
        allowed = 0.05 * n if n >= 1000 else max(0.1 * n, 10)
        assert abs(r["distinct_locations"] - n) <= allowed


def test_approx_quantiles_rank_error(spark, sf_mid):
    ages = defaultdict(list)
    for area, age in duck_rows(
            "SELECT area, TRY_CAST(vict_age AS INTEGER) FROM incident_reports "
            "WHERE regexp_full_match(vict_age, '-?[0-9]+') AND TRY_CAST(vict_age AS INTEGER) > 0", sf_mid):
        ages[area].append(age)
    for r in queries.approx_victim_age_quantiles(spark, sf_mid).collect():
        a = ages[r["area_code"]]
        n = len(a)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[col]
            assert v in a
            assert sum(x < v for x in a) <= (q + 0.01) * n
            assert sum(x <= v for x in a) >= (q - 0.01) * n


def test_approx_top_mo_codes_bounds(spark, sf_mid):
    exact = dict(duck_rows(mo_codes_sql.MO_CODE_COUNTS, sf_mid))
    exact.pop("", None)
    total = sum(exact.values())
    got = {r["mo_code"]: r["n_est"] for r in queries.approx_top_mo_codes(spark, sf_mid).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total


def test_sampled_area_counts_within_bounds(spark, sf_mid):
    exact = dict(duck_rows("SELECT area, count(*) FROM incident_reports GROUP BY area", sf_mid))
    p = 0.01
    for r in queries.sampled_area_counts(spark, sf_mid).collect():
        n = exact[r["area_code"]]
        assert abs(r["n_est"] - n) <= 5 * math.sqrt(n * (1 - p) / p) + 1 / p
        assert r["n_est"] == r["sampled"] / p


def test_dedupe_keeps_one_whole_row_per_report(spark, odd_dir):
    out = queries.dedupe_reports(spark, odd_dir)
    rows = duck_rows("SELECT * FROM incident_reports", odd_dir)
    keys = {r[0] for r in rows}
    got = out.collect()
    assert len(got) == len(keys) == len({r["dr_no"] for r in got})
    originals = set(normalise(rows))
    assert all(normalise([tuple(r)])[0] in originals for r in got)


def test_write_incidents_by_month_round_trip(spark, odd_dir):
    summary = queries.write_incidents_by_month(spark, odd_dir).collect()
    want = duck_rows(_month_summary_sql(), odd_dir)
    assert normalise([tuple(r) for r in summary]) == normalise(want)


def _month_summary_sql():
    from blotter.plans.seasonal_sql import LOAD_INCIDENTS
    return ("SELECT strftime(occurred_date, '%Y-%m') AS ym, count(*), count(DISTINCT incident_id) "
            "FROM (" + LOAD_INCIDENTS + ") GROUP BY 1")


def test_seasonal_job_equals_the_eleven_reports(spark, sf_small):
    from blotter.sources.export import incidents_from_lines
    from blotter.tables import read_lines

    got = queries.seasonal_trends_job(spark, sf_small)
    incidents = incidents_from_lines(read_lines(spark, sf_small))
    want = seasonal.seasonal_union(seasonal.seasonal_reports(incidents))
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()])
    assert {r["report"] for r in got.collect()} == {name for name, _, _ in SEASONAL_REPORTS}


def test_csv_scan_inferred_types(spark, sf_small):
    df = queries.csv_scan_inferred(spark, sf_small)
    types = dict(df.dtypes)
    assert types["DR_NO"] == "bigint"
    assert types["LAT"] == "double"
    assert types["Crm Cd Desc"] == "string"
    assert df.count() == queries.csv_scan_strings(spark, sf_small).count()


def test_forecast_covers_every_area_for_28_days(spark, sf_mid):
    df = queries.area_daily_forecast(spark, sf_mid)
    rows = df.collect()
    areas = {r[0] for r in duck_rows("SELECT area FROM police_areas", sf_mid)}
    assert {r["area_code"] for r in rows} == areas
    assert len(rows) == 28 * len(areas)
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in rows)


@pytest.mark.parametrize("name", ["weapon_use_classifier", "crime_code_from_mo_classifier"])
def test_classifiers_score_every_held_out_report(spark, sf_small, name):
    df = getattr(queries, name)(spark, sf_small)
    rows = df.collect()
    assert rows and all(r["dr_no"] % 10 == 0 for r in rows)
    assert len({r["dr_no"] for r in rows}) == len(rows)
    if name == "weapon_use_classifier":
        assert all(0.0 <= r["p_armed"] <= 1.0 for r in rows)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_shared_seasonal_aggregate_equals_each_report(spark, request, which):
    from blotter.sources import read_incidents

    incidents = read_incidents(spark, request.getfixturevalue(which))
    each = seasonal.seasonal_reports(incidents)
    shared = seasonal.seasonal_reports_from_counts(seasonal.seasonal_counts(incidents))
    for name, df in each.items():
        assert [tuple(r) for r in shared[name].collect()] == [tuple(r) for r in df.collect()], name
        assert shared[name].dtypes == df.dtypes, name


@pytest.mark.parametrize("classifier", [models.weapon_use_classifier, models.crime_code_from_mo_classifier])
def test_classifiers_keep_no_texts_they_do_not_use(spark, sf_small, monkeypatch, classifier):
    class Fitted(Exception):
        pass

    def fit(stages):
        raise Fitted([s for s in stages if isinstance(s, models.StringIndexer)])

    kept = []
    one_per_report = models.one_example_per_report
    monkeypatch.setattr(models, "one_example_per_report", lambda reports: kept.extend(reports.columns) or one_per_report(reports))
    monkeypatch.setattr(models, "Pipeline", fit)
    with pytest.raises(Fitted) as stopped:
        classifier(read_reports(spark, sf_small))
    # All columns are indexed in one pass.
    assert len(stopped.value.args[0]) == 1
    assert "dr_no" in kept and not {"location", "cross_street", "crm_cd_desc", "premis_desc", "weapon_desc"} & set(kept)
