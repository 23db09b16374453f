"""Validated loads: accepted rows equal DuckDB answers; every input row is accepted or quarantined."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deanery.functions.rules import GRADES
from deanery.plans import loads
from deanery.sources.store import store_for
from deanery.sources.tables import LOAD_ORDER, SCHEMAS, Tables, table_path

from .conftest import assert_same, data_root

CASES = [
    (lambda t: loads.load_offerings(t.course_offering, t.course, t.semester, t.faculty), loads.OFFERING_LOAD_SQL,
     "course_offering"),
    (lambda t: loads.load_students(t.student, t.department), loads.STUDENT_INTAKE_SQL, "student"),
    (lambda t: loads.load_enrollments(t.enrollment, t.student, t.course_offering), loads.ENROLLMENT_LOAD_SQL,
     "enrollment"),
]


@pytest.mark.parametrize("job,sql,table", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql_and_keeps_every_row(spark, job, sql, table, folder):
    root = os.path.join(data_root(), folder)
    t = Tables(spark, root)
    loaded = job(t)
    assert_same(loaded.accepted, sql, root)
    assert loaded.accepted.count() + loaded.rejected.count() == t[table].distinct().count()
    assert loaded.rejected.where("rule IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_load_checks_children_against_accepted_parents(spark, folder):
    root = os.path.join(data_root(), folder)
    counts = {r.table_name: r for r in loads.load_records(spark, root).collect()}
    store, t = store_for(spark, "load_records", root), Tables(spark, root)
    for name in LOAD_ORDER[:-1]:
        rows = t[name] if name == "attendance" else t[name].distinct()
        assert counts[name].loaded + counts[name].quarantined == rows.count()
        assert store.read(name).count() == counts[name].loaded
    orphans = store.read("enrollment").join(store.read("course_offering"), "offering_id", "left_anti")
    assert orphans.count() == 0
    assert counts["enrollment_audit"].loaded == t.enrollment_audit.count() + counts["enrollment"].loaded


def test_of_different_rows_with_one_key_exactly_one_is_loaded(spark):
    # Made-up departments for the test. The second D1 loses its key; D3 may then take the name it asked for.
    rows = [("D1", "Arts", None, None, None, None), ("D1", "Law", None, None, None, None),
            ("D1", "Law", None, None, None, None), ("D2", "ARTS", None, None, None, None),
            ("D3", "law", None, None, None, None)]
    loaded = loads.load_simple(spark.createDataFrame(rows, SCHEMAS["department"]), "department")
    assert sorted((r.dept_id, r.dept_name) for r in loaded.accepted.collect()) == [("D1", "Arts"), ("D3", "law")]
    assert sorted((r.dept_id, r.dept_name, r.rule) for r in loaded.rejected.collect()) == \
        [("D1", "Law", "primary_key"), ("D2", "ARTS", "unique:dept_name")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_load_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same(loads.staff_load(spark, root), loads.STAFF_LOAD_SQL, root)
    store, t = store_for(spark, "staff_load", root), Tables(spark, root)
    for name in ("department", "faculty"):
        assert store.read(name).count() + store.read(f"quarantine.{name}").count() == t[name].distinct().count()


def _write_students(spark, folder, students):
    # Made-up departments and students for the test; one email may lack its domain.
    spark.createDataFrame([("CSCI", "Computing", None, None, None, None)], SCHEMAS["department"]) \
        .write.parquet(table_path(folder, "department"))
    spark.createDataFrame(students, SCHEMAS["student"]).write.parquet(table_path(folder, "student"))


def _student(sid, email):
    return (sid, "Ada", "Byron", "CSCI", email, None, None, None, None)


def test_fail_mode_publishes_nothing_when_a_row_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="intake-bad-")
    _write_students(spark, folder, [_student("S000000001", "ada@uni.edu"), _student("S000000002", "ada-at-home")])
    with pytest.raises(loads.LoadRejected):
        loads.student_intake(spark, folder, mode="fail")
    assert not store_for(spark, "student_intake", folder).committed("student_intake")
    # The same load in quarantine mode stores the good row and sets the bad one aside.
    stored = loads.student_intake(spark, folder)
    assert [r.student_id for r in stored.collect()] == ["S000000001"]
    with pytest.raises(loads.LoadRejected):
        loads.student_intake(spark, folder, mode="fail")


def test_fail_mode_loads_a_clean_extract(spark):
    folder = tempfile.mkdtemp(prefix="intake-good-")
    _write_students(spark, folder, [_student("S000000001", "ada@uni.edu"), _student("S000000002", "b@uni.edu")])
    stored = loads.student_intake(spark, folder, mode="fail")
    assert sorted(r.student_id for r in stored.collect()) == ["S000000001", "S000000002"]


def test_strict_enrollment_load_quarantines_bad_grades(spark, tables):
    loose = loads.load_enrollments(tables.enrollment, tables.student, tables.course_offering)
    strict = loads.load_enrollments(tables.enrollment, tables.student, tables.course_offering, strict=True)
    bad = F.col("grade").isNotNull() & ~F.upper("grade").isin(GRADES)
    assert loose.accepted.where(bad).count() > 0
    assert strict.accepted.where(bad).count() == 0
    assert strict.rejected.where("rule = 'valid_grade'").count() > 0
    assert strict.accepted.count() + strict.rejected.count() == loose.accepted.count() + loose.rejected.count()


def _extracts(spark, folder, **changed):
    """Empty extracts of every table, but for the rows given; text columns stand in for dates and numbers."""
    for name in LOAD_ORDER:
        spark.createDataFrame(*changed.get(name, ([], SCHEMAS[name]))).write.parquet(table_path(str(folder), name))


def test_records_with_repeated_names_and_unreadable_values_are_quarantined(spark, tmp_path):
    # Made-up extracts for the test: a repeated department name, a shared teacher email, an impossible date.
    teacher = ("Ada", "Byron", "D1", "ada@uni.edu", None, None, None)
    _extracts(spark, tmp_path,
              department=([("D1", "Arts", None, None, None, None), ("D2", "ARTS", None, None, None, None)],
                          SCHEMAS["department"]),
              faculty=([("F1", *teacher), ("F2", *teacher)], SCHEMAS["faculty"]),
              semester=([("T1", "Fall", "2025-08-01", "2025-12-01"), ("T2", "Odd", "2025-02-31", "2025-06-01")],
                        "semester_id string, semester_name string, start_date string, end_date string"),
              course=([("C1", "Logic", "D1", "3", None), ("C2", "Rhetoric", "D1", "three", None)],
                      "course_id string, course_title string, dept_id string, credits string, description string"),
              student=([("S1", *teacher[:4], None, None, None, None)], SCHEMAS["student"]),
              course_offering=([("O1", "C1", "T1", "F1", None, None, None)], SCHEMAS["course_offering"]),
              enrollment=([("E1", "S1", "O1", "2025-09-01", None)],
                          "enrollment_id string, student_id string, offering_id string, enrollment_date string, grade string"))
    counts = {r.table_name: (r.loaded, r.quarantined) for r in loads.load_records(spark, str(tmp_path)).collect()}
    assert counts == {name: (1, 1) for name in ("department", "faculty", "semester", "course")} | \
        {name: (1, 0) for name in ("student", "course_offering", "enrollment", "enrollment_audit")}
    store = store_for(spark, "load_records", str(tmp_path))
    # The extract has no status column, so its declared default applies.
    assert [r.status for r in store.read("enrollment").collect()] == ["Active"]
    assert [r.rule for r in store.read("quarantine.faculty").collect()] == ["unique:email"]
    assert [(r.start_date, r.rule) for r in store.read("quarantine.unreadable.semester").collect()] == \
        [("2025-02-31", "type:start_date")]


def test_bad_grades_are_stored_as_warnings(spark, sf_dir):
    accepted = loads.enrollment_load(spark, sf_dir)
    warned = store_for(spark, "enrollment_load", sf_dir).read("warnings.enrollment")
    bad = accepted.where(F.col("grade").isNotNull() & ~F.upper("grade").isin(GRADES))
    assert sorted(r.enrollment_id for r in warned.collect()) == sorted(r.enrollment_id for r in bad.collect()) != []


def test_ingest_appends_only_new_marks(spark, tmp_path):
    # Made-up marks for the test.
    day, time = date(2025, 9, 1), datetime(2025, 9, 1, 10)
    _extracts(spark, tmp_path, enrollment=([("E1", "S1", "O1", day, None, "Active")], SCHEMAS["enrollment"]),
              attendance=([(5, "E1", day, " late ", time), (6, "EX", day, "Late", time)], SCHEMAS["attendance"]))
    assert [tuple(r) for r in loads.attendance_ingest(spark, str(tmp_path)).collect()] == [(5, "E1", day, "Late")]
    more = [(3, "E1", day, "Present", time), (7, "E1", date(2025, 9, 2), "Absent", None)]
    spark.createDataFrame(more, SCHEMAS["attendance"]).write.mode("append").parquet(table_path(str(tmp_path), "attendance"))
    for _ in range(2):
        stored = loads.attendance_ingest(spark, str(tmp_path))
        assert sorted((r.attendance_id, r.status) for r in stored.collect()) == [(5, "Late"), (7, "Absent")]
    store = store_for(spark, "attendance_ingest", str(tmp_path), follows=True)
    assert {r.attendance_id: r.rule for r in store.read("quarantine.marks").collect()} == \
        {3: "unique_attendance", 6: "fk:enrollment_id"}
    assert store.read("marks").where("recorded_at IS NOT NULL").count() == 1
