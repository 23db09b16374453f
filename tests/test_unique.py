"""First come, first served under two unique keys, against a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deanery.operators.unique import first_come


def loop(rows):
    """rows: (seq, a, b, ok). The key each row lost to, or None."""
    held_a, held_b, out = set(), set(), {}
    for seq, a, b, ok in sorted(rows):
        out[seq] = None
        if not ok:
            continue
        if a in held_a:
            out[seq] = "a"
        elif b in held_b:
            out[seq] = "b"
        else:
            held_a.add(a)
            held_b.add(b)
    return out


@pytest.mark.parametrize("in_one_task", [0, 20, 1000])
@pytest.mark.parametrize("values", [3, 40, 400])
def test_equals_a_plain_loop(spark, values, in_one_task):
    draw = random.Random(values)
    rows = [(i, draw.choice([None, *map(str, range(values))]), draw.randrange(values), draw.random() < 0.9)
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, a string, b int, ok boolean")
    got = first_come(df, ["seq"], {"a": ["a"], "b": ["b"]}, F.col("ok"), in_one_task=in_one_task)
    assert {r.seq: r.lost for r in got.collect()} == loop(rows)


def test_a_chain_of_conflicts_and_a_hot_key(spark):
    # Each row shares one key with the row before it, so every second one is accepted.
    chain = [(i, str((i + 1) // 2), i // 2, True) for i in range(12)]
    hot = [(100 + i, "hot", 1000 + i, True) for i in range(50)]
    df = spark.createDataFrame(chain + hot, "seq long, a string, b int, ok boolean")
    for in_one_task in (0, 1000):
        got = first_come(df, ["seq"], {"a": ["a"], "b": ["b"]}, F.col("ok"), in_one_task=in_one_task)
        assert {r.seq: r.lost for r in got.collect()} == loop(chain + hot)


def test_no_rows(spark):
    df = spark.createDataFrame([], "seq long, a string")
    assert first_come(df, ["seq"], {"a": ["a"]}, F.lit(True)).collect() == []
