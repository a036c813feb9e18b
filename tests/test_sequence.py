"""The next row within a key, computed across range partitions, equals a
brute-force sort; merging changes into a history equals rebuilding it."""

import random

from pyspark.sql import functions as F

from blotter import queries
from blotter.operators.sequence import next_in_order
from blotter.plans import status
from blotter.tables import read_status_updates
from conftest import normalise


def brute_next(rows):
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, seq in by_key.items():
        for i, (t, v) in enumerate(seq):
            out[(k, t)] = seq[i + 1][1] if i + 1 < len(seq) else None
    return out


def test_hot_key_split_across_partitions(spark):
    rng = random.Random(3)
    # One key holds most rows; a few keys have a single row.
    rows = [(1, t, f"v{t}") for t in rng.sample(range(100_000), 3000)]
    rows += [(k, t, f"w{k}-{t}") for k in range(2, 40) for t in rng.sample(range(1000), rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = next_in_order(df, "k", ["t"], ["v"], partitions=16).collect()
    want = brute_next(rows)
    assert len(got) == len(rows)
    assert {(r["k"], r["t"]): r["next_v"] for r in got} == want


def test_single_rows_and_many_partitions(spark):
    rows = [(k, 0, f"x{k}") for k in range(5)] + [(9, 1, "a"), (9, 2, "b")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = next_in_order(df, "k", ["t"], ["v"], partitions=32).collect()
    assert {(r["k"], r["t"]): r["next_v"] for r in got} == brute_next(rows)


def test_merge_equals_rebuild(spark, odd_dir):
    updates = read_status_updates(spark, odd_dir)
    cutoff = updates.agg(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).first()[0]
    first = updates.where(F.unix_timestamp("received_at") < cutoff)
    later = updates.where(F.unix_timestamp("received_at") >= cutoff)
    merged = status.merge_status_history(status.status_history(first), later.dropDuplicates(["update_id"]))
    rebuilt = normalise([tuple(r) for r in queries.status_history(spark, odd_dir).collect()])
    assert normalise([tuple(r) for r in merged.collect()]) == rebuilt
    again = status.merge_status_history(merged, later)
    assert normalise([tuple(r) for r in again.collect()]) == rebuilt
