"""Distributed running totals and group numbering equal a brute-force pass."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaarlens.operators.running import number_within_groups, running_total


def test_running_total_matches_sequential_sum(spark):
    rng = random.Random(3)
    # Made-up values with many ties on the leading sort key.
    rows = [(f"k{i:05d}", rng.choice([0, 5, 5, 7, 100, -3])) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, v int")
    got = running_total(df, [F.desc("v"), F.asc("key")], "v", partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected, acc = {}, 0
    for pos, (k, v) in enumerate(ordered, start=1):
        acc += v
        expected[k] = (pos, acc)
    assert len(got) == len(rows)
    for r in got:
        assert (r.position, r.running) == expected[r.key]
        assert r.grand_total == sum(v for _, v in rows)


def test_numbering_splits_a_hot_group_without_changing_positions(spark):
    rng = random.Random(5)
    # A made-up hot group "A" holds most rows; others are small, one value is null.
    rows = [("A" if rng.random() < 0.7 else rng.choice(["B", "C", None]), i, rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id int, day int")
    got = number_within_groups(df, "g", [F.asc("day"), F.asc("id")], previous_of="day", partitions=9).collect()
    by_group = {}
    for g, i, d in rows:
        by_group.setdefault(g, []).append((d, i))
    expected = {}
    for g, items in by_group.items():
        items.sort()
        for pos, (d, i) in enumerate(items, start=1):
            expected[i] = (pos, items[pos - 2][0] if pos > 1 else None)
    assert len(got) == len(rows)
    for r in got:
        assert (r.position, r.previous) == expected[r.id]
