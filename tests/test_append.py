"""A second extract, added line by line, against a plain loop over the same lines."""

from __future__ import annotations

import os
import random
import re
from datetime import date

import pytest

from deanery.plans import append
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import SCHEMAS, Tables, table_path

from .conftest import data_root


def _real_date(text):
    try:
        return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text.strip(" "))) and bool(date.fromisoformat(text.strip(" ")))
    except ValueError:
        return False


def _whole(text):
    return bool(re.fullmatch(r"-?[0-9]+", text.strip(" "))) and -2**31 <= int(text) < 2**31


def loop(sections, enrollments, courses, terms, teachers, students, offerings, enrolled):
    """What becomes of each line when lines are taken one at a time. Stored rows are tuples of their keys."""
    out = {}
    ids, triples = {o[0] for o in offerings}, {o[1:] for o in offerings}
    for line, oid, course, term, teacher, capacity in sorted(sections, key=lambda r: r[0]):
        if None in (oid, course, term, teacher):
            result = "missing value"
        elif capacity is not None and not _whole(capacity):
            result = "bad value"
        elif course not in courses or term not in terms or teacher not in teachers:
            result = "unknown reference"
        elif oid in ids or (course, term, teacher) in triples:
            result = "duplicate"
        else:
            result = "accepted"
            ids.add(oid)
            triples.add((course, term, teacher))
        out["offering", line] = result
    known, pairs = {e[0] for e in enrolled}, {e[1:] for e in enrolled}
    for line, eid, student, oid, day in sorted(enrollments, key=lambda r: r[0]):
        if None in (eid, student, oid, day):
            result = "missing value"
        elif not _real_date(day):
            result = "bad value"
        elif student not in students or oid not in ids:
            result = "unknown reference"
        elif eid in known or (student, oid) in pairs:
            result = "duplicate"
        else:
            result = "accepted"
            known.add(eid)
            pairs.add((student, oid))
        out["enrollment", line] = result
    return out


def _expected(spark, root):
    def rows(name, *cols):
        return [tuple(r) for r in spark.read.parquet(table_path(root, name)).select(*cols).collect()]
    return loop(rows("offering_extract", "line_id", "offering_id", "course_id", "semester_id", "faculty_id", "max_capacity"),
                rows("enrollment_extract", "line_id", "enrollment_id", "student_id", "offering_id", "enrollment_date"),
                *({r[0] for r in rows(name, key)} for name, key in (
                    ("course", "course_id"), ("semester", "semester_id"), ("faculty", "faculty_id"), ("student", "student_id"))),
                rows("course_offering", "offering_id", "course_id", "semester_id", "faculty_id"),
                rows("enrollment", "enrollment_id", "student_id", "offering_id"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_extracts(spark, folder):
    root = os.path.join(data_root(), folder)
    got = append.extract_append(spark, root)
    assert {(r.source, r.line_id): r.result for r in got.collect()} == _expected(spark, root)
    store, t = store_for(spark, "extract_append", root), Tables(spark, root)
    added = got.where("source = 'enrollment' AND result = 'accepted'").count()
    for table in ("enrollment", "enrollment_audit"):
        assert store.read(table).count() == t[table].count() + added
    assert store.read("course_offering").count() == t.course_offering.count() + \
        got.where("source = 'offering' AND result = 'accepted'").count()
    assert append.quarantined_lines(store, "extract", "enrollment").count() == \
        got.where("source = 'enrollment' AND result != 'accepted'").count()
    append.extract_append(spark, root)
    assert store.read("enrollment_audit").count() == t.enrollment_audit.count() + added


def test_random_conflicts_and_a_stopped_run(spark, tmp_path, monkeypatch):
    # Made-up lines for the test: few ids and pairs, so that most lines conflict with several others.
    draw = random.Random(5)

    def pick(*values):
        return draw.choice(values)

    sections = [(i, pick(None, *"abcdefgh"), pick(*"CDE", "x"), pick(*"TU"), pick(*"FG"), None, None,
                 pick(None, "5", " 7 ", "-1", "", "forty", "2147483648", "2147483647", "1.0")) for i in range(40)]
    enrollments = [(i, pick(None, *map(str, range(60))), f"S{draw.randrange(9)}", pick(*"abcdefghz"),
                    pick("2025-09-01", " 2025-09-01", "2025-9-1", "2025-02-30", None, "2025-09-01", "2025-09-02"),
                    pick(None, "A", "Q"), pick(" active", None, "odd")) for i in range(300)]
    stored = {"course": [("C", "c", "D", 1, None), ("D", "d", "D", 1, None), ("E", "e", "D", 1, None)],
              "semester": [("T", "t", None, None), ("U", "u", None, None)],
              "faculty": [(f, f, f, "D", f, None, None, None) for f in "FG"],
              "student": [(f"S{i}", "x", "y", "D", None, None, None, None, None) for i in range(8)],
              "course_offering": [("a", "C", "T", "F", None, None, None)],
              "enrollment": [("7", "S1", "a", None, None, None)], "enrollment_audit": []}
    for name, rows in stored.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    spark.createDataFrame(sections, "line_id long, offering_id string, course_id string, semester_id string, faculty_id string,"
                          "classroom string, schedule string, max_capacity string").write.parquet(table_path(str(tmp_path), "offering_extract"))
    spark.createDataFrame(enrollments, "line_id long, enrollment_id string, student_id string, offering_id string,"
                          "enrollment_date string, grade string, status string").write.parquet(table_path(str(tmp_path), "enrollment_extract"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    store = store_for(spark, "extract_append", str(tmp_path))
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", stop)
        with pytest.raises(RuntimeError):
            append.extract_append(spark, str(tmp_path))
    assert store.read("enrollment").count() == 1 and store.read("enrollment_audit").count() == 0
    want = _expected(spark, str(tmp_path))
    assert {(r.source, r.line_id): r.result for r in append.extract_append(spark, str(tmp_path)).collect()} == want
    assert {r.status for r in store.read("enrollment").collect()} <= {None, "Active", "odd"}
    assert store.read("warnings.enrollment.extract").select("grade").distinct().collect() == [("Q",)]
