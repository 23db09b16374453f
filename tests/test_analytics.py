"""Analytic jobs (academics, attendance, audit, timetable) against DuckDB answers."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from deanery.plans import attendance as at
from deanery.plans import audit as au
from deanery.plans import timetable as tt
from deanery.sources.tables import frame


def test_old_grades_come_from_the_entry_just_before(spark, tables):
    # Made-up log for the test: entry 4 was written late, 3 has no request, and 2 has two.
    log = [(1, "E1", None, None, "INSERT", datetime(2025, 1, 1), "a"), (2, "E1", None, None, "UPDATE", datetime(2025, 1, 2), "a"),
           (3, "E1", None, None, "UPDATE", datetime(2025, 1, 4), "b"), (4, "E1", None, None, "UPDATE", datetime(2025, 1, 3), "c"),
           (5, "E1", None, None, "UPDATE", datetime(2025, 1, 4), "a"), (6, "E2", None, None, "UPDATE", datetime(2025, 1, 1), "a")]
    posted = [(1, "E1", "C", None, 2), (2, "E1", "B", None, 2), (3, "E1", "A", None, 4), (4, "E1", "D", None, 5),
              (5, "E2", "F", None, 6), (6, "E2", "X", None, None), (7, "E2", "Y", None, 1)]
    stored = [("E1", "S", "O", None, "D", None), ("E1", "S", "O", None, "D", None), ("E2", "S", "O", None, None, None),
              ("E3", "S", "O", None, "A", None), ("E4", "S", "O", None, None, None)]
    t = tables.with_tables(enrollment_audit=frame(spark, "enrollment_audit", log), grade_posting=frame(spark, "grade_posting", posted),
                           enrollment=frame(spark, "enrollment", stored))
    got = {r.audit_id: (r.posting_id, r.old_grade, r.new_grade) for r in au.grade_change_detail(t).collect()}
    assert got == {2: (2, None, "B"), 4: (3, "B", "A"), 3: (None, "A", None), 5: (4, None, "D"), 6: (5, None, "F")}
    issues = {r.enrollment_id: (r.stored_grade, r.posted_grade, r.issue, r.changed_by) for r in au.unexplained_grades(t).collect()}
    assert issues == {"E2": (None, "F", "removed", "a"), "E3": ("A", None, "never posted", None)}


def test_rooms_with_too_few_seats(spark, tables):
    # Made-up rooms and sections for the test.
    rooms = frame(spark, "classroom", [("A", 10), ("B", None)])
    sections = frame(spark, "course_offering", [(f"O{i}", "C", "T", "F", room, None, seats) for i, (room, seats) in enumerate(
        [("A", 12), ("A", 10), ("A", None), ("B", 12), ("Z", 12), (None, 12)])])
    found = tt.undersized_classrooms(tables.with_tables(classroom=rooms, course_offering=sections)).collect()
    assert [tuple(r) for r in found] == [("O0", "T", "A", 12, 10, 2)]
