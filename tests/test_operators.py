"""The skew-safe operators against plain Python, on small made-up tables with odd rows.

Each table has one hot group holding about a third of the rows, NULL group
values, and is cut into many small range buckets, so the cross-bucket
offsets and carried values are exercised.
"""

from __future__ import annotations

import random

from pyspark.sql import types as T

from deanery.operators import ordering
from deanery.operators.graph import connected_components
from deanery.operators.ordering import dense_ids, ordered_positions, with_range_bucket
from deanery.operators.scan import carry_forward, previous_values

_SCHEMA = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("v", T.StringType()),
])


def _rows(n: int = 3000, seed: int = 5):
    rng = random.Random(seed)
    seqs = rng.sample(range(10 * n), n)
    rows = []
    for i, seq in enumerate(seqs):
        if i % 3 == 0:
            g = "hot"
        elif i % 17 == 0:
            g = None
        else:
            g = f"g{rng.randrange(40)}"
        v = None if rng.random() < 0.6 else f"v{seq}"
        rows.append((g, seq, v))
    return rows


def _brute_positions(rows):
    by_group = {}
    for g, seq, _ in rows:
        by_group.setdefault(g, []).append(seq)
    out = {}
    for g, seqs in by_group.items():
        for i, seq in enumerate(sorted(seqs), start=1):
            out[(g, seq)] = i
    return out


def test_range_bucket_is_monotone_in_the_key(spark):
    df = spark.createDataFrame(_rows(), _SCHEMA)
    got = with_range_bucket(df, ["g", "seq"], out="b", buckets=24).collect()
    ordered = sorted(got, key=lambda r: ((r.g is not None, r.g or ""), r.seq))
    buckets = [r.b for r in ordered]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 10
    hot = {r.b for r in got if r.g == "hot"}
    assert len(hot) > 3


def test_ordered_positions_match_python_with_hot_and_null_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, _SCHEMA)
    got = {(r.g, r.seq): r.position for r in ordered_positions(df, ["seq"], ["g"]).collect()}
    assert got == _brute_positions(rows)


def test_ordered_positions_over_more_than_256_ranges_of_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 4)
    rows = _rows()
    df = spark.createDataFrame(rows, _SCHEMA)
    hot = with_range_bucket(df, ["g", "seq"], out="b").where("g = 'hot'")
    got = {(r.g, r.seq): r.k for r in ordered_positions(df, ["seq"], ["g"], out="k", start=100, sized_by=df).collect()}
    assert hot.select("b").distinct().count() > 200
    assert got == {key: 100 + pos for key, pos in _brute_positions(rows).items()}


def test_dense_ids_are_gap_free_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, _SCHEMA)
    got = sorted((r.seq, r.id) for r in dense_ids(df, ["seq"], start=7).collect())
    assert [i for _, i in got] == list(range(8, 8 + len(rows)))


def test_dense_ids_on_an_empty_table(spark):
    df = spark.createDataFrame([], _SCHEMA)
    assert dense_ids(df, ["seq"]).count() == 0


def test_carry_forward_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, _SCHEMA)
    for inclusive in (True, False):
        got = {(r.g, r.seq): r.v_last for r in
               carry_forward(df, ["g"], "seq", ["v"], inclusive=inclusive).collect()}
        want = {}
        by_group = {}
        for g, seq, v in rows:
            by_group.setdefault(g, []).append((seq, v))
        for g, items in by_group.items():
            last = None
            for seq, v in sorted(items):
                if inclusive and v is not None:
                    last = v
                want[(g, seq)] = last
                if not inclusive and v is not None:
                    last = v
        assert got == want


def test_components_on_a_long_chain(spark):
    # A made-up path of 80 members whose smallest id sits at the far end, plus a separate pair.
    n = 80
    rows = []
    for i in range(n - 1):
        rows += [(f"m{n - i:03d}", f"g{i}"), (f"m{n - i - 1:03d}", f"g{i}")]
    rows += [("x1", "h"), ("x2", "h"), ("x2", "h")]
    members = spark.createDataFrame(rows, "member string, grp string")
    got = {r.member: (r.component, r.size) for r in connected_components(members, "member", "grp").collect()}
    want = {f"m{i:03d}": ("m001", n) for i in range(1, n + 1)}
    want.update({"x1": ("x1", 2), "x2": ("x1", 2)})
    assert got == want


def test_previous_values_match_python_with_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    rows = _rows()
    got = previous_values(spark.createDataFrame(rows, _SCHEMA), ["g"], ["seq"], ["v"]).collect()
    last, want = {}, {}
    for g, seq, v in sorted(rows, key=lambda r: r[1]):
        want[g, seq, v] = last.get(g)
        last[g] = v
    assert {(r.g, r.seq, r.v): r.v_before for r in got} == want and len(got) == len(rows)
