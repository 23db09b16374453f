"""Data-quality rules against DuckDB answers, on clean-ish and odd tables."""

from __future__ import annotations

import os

import pytest

from deanery.plans import common
from deanery.plans import quality as q
from deanery.sources.tables import Tables, frame

from .conftest import assert_same, data_root

CASES = [
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_primary_key, q.CHECK_PRIMARY_KEY_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_unique_composite, q.CHECK_UNIQUE_COMPOSITE_SQL),
    (q.check_foreign_key, q.CHECK_FOREIGN_KEY_SQL),
    (q.check_positive_credits, q.CHECK_POSITIVE_CREDITS_SQL),
    (q.check_date_order, q.CHECK_DATE_ORDER_SQL),
    (q.check_grade_domain, q.CHECK_GRADE_DOMAIN_SQL),
    (q.check_enum, q.CHECK_ENUM_SQL),
    (q.check_length, q.CHECK_LENGTH_SQL),
    (q.quality_scan, q.QUALITY_SCAN_SQL),
    (q.enrollment_insert_rows, q.APPLY_DEFAULTS_SQL),
    (q.assign_attendance_ids, q.ASSIGN_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same(job(Tables(spark, root)), sql, root)


def test_planted_faults_are_found(spark, tables):
    # Made-up rows for the test: each breaks one declared rule.
    students = frame(spark, "student", [
        ("S1", "Ann", "Lee", "CS", "ann@x.io", None, None, None, None),
        ("S1", "Ann", "Lee", "CS", "ann@x.io", None, None, None, None),
        ("S2", None, "Roe", "CS", "ANN@x.io", None, None, None, None),
        ("S3", "Bo", "Li", "NOPE", "b" * 101, None, None, "x" * 70000, None),
    ])
    depts = frame(spark, "department", [("CS", "Computing", None, None, None, None)])
    t = tables.with_tables(student=students, department=depts)
    got = {(r.rule, r.row_key, r.value) for r in q.check_not_null(t).where("table_name='student'").collect()}
    assert got == {("not_null:first_name", "S2", None)}
    got = {(r.row_key, r.value) for r in q.check_primary_key(t).where("table_name='student'").collect()}
    assert got == {("S1", "2")}
    got = {(r.row_key, r.value) for r in q.check_unique(t).where("table_name='student'").collect()}
    assert got == {("S1", "ann@x.io")}
    got = {(r.rule, r.row_key, r.value) for r in q.check_foreign_key(t).where("table_name='student'").collect()}
    assert got == {("fk:dept_id", "S3", "NOPE")}
    got = {(r.rule, r.value) for r in q.check_length(t).where("table_name='student'").collect()}
    assert got == {("length:email", "101"), ("length:address", "70000")}


def test_repeated_rows_count_as_the_single_checks_say(spark, tables):
    # Made-up rows for the test: repeats of a row count again for credits and marks, once for missing values.
    courses = frame(spark, "course", [("C1", None, "D", 0, None)] * 3)
    marks = frame(spark, "attendance", [(1, "E", None, "away", None)] * 2 + [(2, "E", None, None, None)])
    t = tables.with_tables(course=courses, attendance=marks)
    for table, checks in (("course", (q.check_not_null, q.check_length, q.check_positive_credits)),
                          ("attendance", (q.check_not_null, q.check_enum))):
        want = sorted(str(tuple(r)) for check in checks for r in check(t).where(f"table_name = '{table}'").collect())
        assert sorted(str(tuple(r)) for r in q.row_violations(t, table).collect()) == want


def test_rows_are_dealt_to_more_tasks_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PARTITION", 100)
    rows = common.dealt(spark.range(2000).selectExpr("id DIV 2 AS key"), "key")
    parts = rows.rdd.mapPartitions(lambda part: [[r.key for r in part]]).collect()
    assert len(parts) == 20 and max(map(len, parts)) < 250
    assert sum(len(set(part)) for part in parts) == 1000


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "request_seq long, status string")
    assert q.apply_defaults(rows, "enrollment").collect()[0].status is None
    rows = spark.createDataFrame([(1,)], "request_seq long")
    assert q.apply_defaults(rows, "enrollment").collect()[0].status == "Active"
