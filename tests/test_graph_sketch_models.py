"""Graph walks against brute force, sketches against exact counts, models against their quality bars."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from deanery.plans import models, network, sketches
from deanery.sources.tables import Tables, frame

from .conftest import data_root, duck


def _memberships(t, term):
    return [(r.student_id, r.offering_id) for r in network.term_memberships(t, term).collect()]


def _brute_components(pairs):
    by_group = defaultdict(set)
    for m, g in pairs:
        by_group[g].add(m)
    adj = defaultdict(set)
    for members in by_group.values():
        for m in members:
            adj[m] |= members
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for n in adj[todo.popleft()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        for n in seen:
            comp[n] = (min(seen), len(seen))
    return comp, adj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_and_hops_match_brute_force(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    comp, adj = _brute_components(_memberships(t, "FALL2025"))
    got = {r.student_id: (r.component, r.size) for r in network.co_enrollment_components(t).collect()}
    assert got == comp
    index = min(adj)
    dist, todo = {index: 0}, deque([index])
    while todo:
        n = todo.popleft()
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                todo.append(m)
    want = {s: d for s, d in dist.items() if 0 < d <= 2}
    assert {r.student_id: r.hops for r in network.exposure_contacts(t).collect()} == want


def test_components_on_made_up_chain(spark, tables):
    # Made-up enrollments: A-B share O1, B-C share O2, D alone in O3, E-F share O4.
    enr = frame(spark, "enrollment", [(f"E{i}", s, o, None, None, "Active") for i, (s, o) in enumerate(
        [("A", "O1"), ("B", "O1"), ("B", "O2"), ("C", "O2"), ("D", "O3"), ("E", "O4"), ("F", "O4")])])
    offs = frame(spark, "course_offering", [(o, "C1", "T", "F1", None, None, None) for o in ["O1", "O2", "O3", "O4"]])
    t = tables.with_tables(enrollment=enr, course_offering=offs)
    got = {r.student_id: (r.component, r.size) for r in network.co_enrollment_components(t, "T").collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 2), "F": ("E", 2)}
    assert {r.student_id: r.hops for r in network.exposure_contacts(t, "T").collect()} == {"B": 1, "C": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_their_bounds(spark, folder):
    root = os.path.join(data_root(), folder)
    t = Tables(spark, root)
    con = duck(root)
    exact = dict(con.execute(sketches.APPROX_DISTINCT_STUDENTS_EXACT_SQL).fetchall())
    got = {r.course_id: r.students_est for r in sketches.approx_distinct_students_per_course(t).collect()}
    assert set(got) == set(exact)
    for course, n in exact.items():
        if n <= 100:
            assert got[course] == n
        else:
            assert abs(got[course] - n) <= 0.05 * n
    rows = con.execute(sketches.HEAVY_REQUESTED_EXACT_SQL).fetchall()
    total = rows[0][2]
    heavy = {r.offering_id: r.requests_est for r in sketches.heavy_requested_offerings(t).collect()}
    true = {o: n for o, n, _ in rows}
    assert {o for o, n in true.items() if n >= 0.01 * total} <= set(heavy)
    assert all(true[o] >= 0.009 * total and abs(heavy[o] - true[o]) <= 0.001 * total for o in heavy)
    sizes = defaultdict(list)
    for dept, _, size in con.execute(sketches.SECTION_SIZES_SQL).fetchall():
        sizes[dept].append(size)
    for r in sketches.approx_section_size_quantiles(t).collect():
        values = sorted(sizes[r.dept_id])
        n = len(values)
        assert r.sections == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got_v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_models_meet_quality_bars(spark, tables):
    features = models.enrollment_features(tables)
    scored = models.withdrawal_risk_model(tables).join(features.select("enrollment_id", "withdrew"), "enrollment_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_withdraw", labelCol="withdrew").evaluate(scored)
    assert auc >= 0.70
    graded = features.where(F.col("points").isNotNull())
    train, held_out = models._split(graded, models.AS_OF, models.SPLIT)
    mean = train.agg(F.avg("points")).first()[0]
    pred = models.grade_prediction(tables).join(held_out.select("enrollment_id", "points"), "enrollment_id")
    err = pred.agg(F.sqrt(F.avg((F.col("predicted_points") - F.col("points")) ** 2)),
                   F.sqrt(F.avg((F.lit(mean) - F.col("points")) ** 2)), F.count(F.lit(1))).first()
    assert err[2] == held_out.count()
    assert err[0] <= 0.9 * err[1]


def test_recommendations_find_hidden_courses_better_than_popularity(spark, tables):
    """One course of every student is hidden; more of them are recommended than the most taken courses would hit."""
    taken = models.courses_taken(tables)
    hidden = taken.groupBy("student_id").agg(F.min_by("course_id", F.xxhash64("student_id", "course_id")).alias("course_id"))
    rest = taken.join(hidden, ["student_id", "course_id"], "left_anti")
    students, courses = (tables[n].select(c).distinct() for n, c in (("student", "student_id"), ("course", "course_id")))
    wanted = {tuple(r) for r in hidden.collect()}
    found = {(r.student_id, r.course_id) for r in models.recommend(rest, students, courses, 5).collect()}
    own = {r.student_id: set(r.own) for r in rest.groupBy("student_id").agg(F.collect_set("course_id").alias("own")).collect()}
    popular = [r.course_id for r in rest.groupBy("course_id").count().orderBy(F.desc("count"), "course_id").collect()]
    common = {(s, c) for s, _ in wanted for c in [c for c in popular if c not in own.get(s, ())][:5]}
    assert len(wanted & found) > 1.1 * len(wanted & common)


def test_course_scores_are_shuffled_once_per_taken_course(spark):
    heard = spark.createDataFrame([("S1", [1, 2, 3], [None, 0.5, 0.25]), ("S1", [4, 2, 1], [None, 0.25, 0.5])],
                                  "student_id string, others array<int>, nears array<double>")
    scores = models.summed_scores(heard)
    assert {tuple(r) for r in scores.collect()} == {("S1", 2, 0.75), ("S1", 3, 0.25)}
    assert scores._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_recommendations_skip_taken_courses(spark, tables):
    recs = models.course_recommendation(tables, k=3)
    taken = (tables.enrollment.join(tables.course_offering.select("offering_id", "course_id"), "offering_id")
             .select("student_id", "course_id").distinct())
    assert recs.join(taken, ["student_id", "course_id"]).count() == 0
    per_student = {r["student_id"]: r["count"] for r in recs.groupBy("student_id").count().collect()}
    assert per_student == {r.student_id: 3 for r in tables.student.select("student_id").distinct().collect()}
    assert recs.join(tables.course, "course_id", "left_anti").count() == 0
    segments = models.student_segments(tables)
    assert segments.count() == tables.student.select("student_id").distinct().count()
