"""Bulk write jobs: DuckDB answers over real tables and one-call-at-a-time models."""

from __future__ import annotations

import os
import random

import pytest

from deanery.plans import enrollment as en
from deanery.plans import grades as gr
from deanery.plans import purge as pu
from deanery.plans import students as st
from deanery.sources.tables import Tables, frame

from .conftest import assert_same, data_root
from .models import change_model, enroll_model

CASES = [
    (en.enroll_outcomes, en.ENROLL_OUTCOMES_SQL),
    (en.enroll_apply, en.ENROLL_APPLY_SQL),
    (en.audit_inserts, en.AUDIT_INSERTS_SQL),
    (en.capacity_demand, en.CAPACITY_DEMAND_SQL),
    (en.offering_waitlist, en.OFFERING_WAITLIST_SQL),
    (en.seat_availability, en.SEAT_AVAILABILITY_SQL),
    (gr.grade_outcomes, gr.GRADE_OUTCOMES_SQL),
    (gr.grade_apply, gr.GRADE_APPLY_SQL),
    (gr.audit_updates, gr.AUDIT_UPDATES_SQL),
    (gr.grade_distribution, gr.GRADE_DISTRIBUTION_SQL),
    (pu.delete_restricted, pu.DELETE_RESTRICTED_SQL),
    (pu.audit_deletes, pu.AUDIT_DELETES_SQL),
    (st.student_insert_gate, st.STUDENT_INSERT_GATE_SQL),
    (st.possible_duplicate_students, st.POSSIBLE_DUPLICATE_STUDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_job_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same(job(Tables(spark, root)), sql, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enroll_outcomes_equal_one_call_at_a_time(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    got = {r.request_seq: r.result for r in en.enroll_outcomes(t).collect()}
    want = enroll_model(
        [tuple(r) for r in t.enroll_request.select("request_seq", "student_id", "offering_id").collect()],
        [r.student_id for r in t.student.select("student_id").collect()],
        {r.offering_id: r.max_capacity for r in t.course_offering.collect()},
        [tuple(r) for r in t.enrollment.select("enrollment_id", "student_id", "offering_id").collect()])
    assert got == want


def test_a_section_requested_over_many_blocks_fills_up_in_order(spark, tables, monkeypatch):
    monkeypatch.setattr(en, "REQUESTS_PER_BLOCK", 5)
    # Made-up rows for the test: 40 students ask for 17 seats, some of them twice, in blocks of 5 requests.
    students = frame(spark, "student", [(f"S{i}", *[None] * 8) for i in range(40)])
    offerings = frame(spark, "course_offering", [("O1", *[None] * 5, 17)])
    asked = [(i, f"S{i * 7 % 40}", "O1", None) for i in range(60)]
    t = tables.with_tables(student=students, course_offering=offerings, enrollment=frame(spark, "enrollment", []),
                           enroll_request=frame(spark, "enroll_request", asked))
    want = enroll_model([r[:3] for r in asked], [f"S{i}" for i in range(40)], {"O1": 17}, [])
    assert {r.request_seq: r.result for r in en.enroll_outcomes(t).collect()} == want
    assert [tuple(r) for r in en.capacity_demand(t).collect()] == [
        ("O1", 60, 17, sum("maximum" in v for v in want.values()), 23)]


def test_enroll_edge_cases(spark, tables):
    # Made-up rows for the test: one seat left in O1, O2 unlimited, O3 with capacity 0.
    offerings = frame(spark, "course_offering", [
        ("O1", "C1", "T1", "F1", None, None, 2), ("O2", "C1", "T1", "F1", None, None, None),
        ("O3", "C1", "T1", "F1", None, None, 0)])
    students = frame(spark, "student", [(f"S{i}", "a", "b", "D", "a@b.c", None, None, None, None)
                                        for i in range(1, 5)])
    enrollment = frame(spark, "enrollment", [("E1", "S1", "O1", None, "A", "Completed")])
    reqs = spark.createDataFrame(
        [(1, "SX", "OX"), (2, "S2", "OX"), (3, "S1", "O1"), (4, "S2", "O1"), (5, "S2", "O1"),
         (6, "S3", "O1"), (7, "S3", "O1"), (8, "S3", "O2"), (9, None, "O2"), (10, "S4", "O3"),
         (11, "s4", "O2")],
        "request_seq long, student_id string, offering_id string")
    t = tables.with_tables(course_offering=offerings, student=students, enrollment=enrollment,
                           enroll_request=reqs)
    got = {r.request_seq: r.result.split(":")[1].strip() for r in en.enroll_outcomes(t).collect()}
    assert got == {1: "Student does not exist", 2: "Course offering does not exist",
                   3: "Student already enrolled in this course", 4: "Student enrolled successfully",
                   5: "Student already enrolled in this course", 6: "Course has reached maximum capacity",
                   7: "Course has reached maximum capacity", 8: "Student enrolled successfully",
                   9: "Student does not exist", 10: "Course has reached maximum capacity",
                   11: "Student does not exist"}
    added = {r.enrollment_id for r in en.enroll_apply(t).collect()}
    assert added == {"E1", "ENR000000000004", "ENR000000000008"}


def test_random_enroll_batches_match_model(spark, tables):
    rng = random.Random(7)
    offerings = [(f"O{i}", "C", "T", "F", None, None, rng.choice([None, 0, -1, 1, 2, 3, 5]))
                 for i in range(8)]
    studs = [f"S{i}" for i in range(12)]
    enr = [(f"E{i}", rng.choice(studs), rng.choice(offerings)[0], None, None, "Active") for i in range(10)]
    reqs = [(seq, rng.choice(studs + [None, "SX"]), rng.choice([o[0] for o in offerings] + [None, "OX"]))
            for seq in rng.sample(range(1, 10_000), 400)]
    t = tables.with_tables(
        course_offering=frame(spark, "course_offering", offerings),
        student=frame(spark, "student", [(s, "a", "b", "D", "a@b.c", None, None, None, None) for s in studs]),
        enrollment=frame(spark, "enrollment", enr),
        enroll_request=spark.createDataFrame(reqs, "request_seq long, student_id string, offering_id string")
        .repartition(7))
    got = {r.request_seq: r.result for r in en.enroll_outcomes(t).collect()}
    want = enroll_model(reqs, studs, {o[0]: o[6] for o in offerings}, [(e[0], e[1], e[2]) for e in enr])
    assert got == want


def test_grade_edge_cases(spark, tables):
    enrollment = frame(spark, "enrollment", [("E5", "S1", "O1", None, None, "Active")])
    # Made-up requests for the test.
    reqs = spark.createDataFrame(
        [(1, "E5", "B"), (2, "E5", "A"), (3, "E5", "A"), (4, "E5", "A+"), (5, "E5", None),
         (6, "EX", "Z"), (7, "E5", "b+"), (8, "E5", " B"), (9, None, "A")],
        "request_seq long, enrollment_id string, grade string")
    t = tables.with_tables(enrollment=enrollment, grade_request=reqs)
    got = {r.request_seq: r.result for r in gr.grade_outcomes(t).collect()}
    assert got[4] == got[5] == got[8] == "Error: Invalid grade provided"
    assert got[6] == got[9] == "Error: Enrollment record not found"
    assert got[7] == "Success: Grade updated to b+"
    row = gr.grade_apply(t).collect()[0]
    assert (row.grade, row.status) == ("b+", "Active")
    assert gr.audit_updates(t).count() == 4


def _student_dicts(t):
    return {r.student_id: r.asDict() for r in t.student.distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_feed_matches_model(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    rows, log, versions = change_model(_student_dicts(t), [r.asDict() for r in t.student_change.collect()])
    gate = {r.change_seq: (r.email, r.error) for r in st.student_update_gate(t).collect()}
    want_gate = {seq: (email, None if ok else "Invalid email format")
                 for seq, known, ok, email in log if known}
    assert gate == want_gate
    merged = {r.student_id: r.asDict() for r in st.student_upsert(t).collect()}
    assert merged == {sid: {"student_id": sid, **{k: v for k, v in r.items() if k != "student_id"}}
                      for sid, r in rows.items()}
    got_versions = {(r.student_id, r.version): (r.email, r.dept_id, r.phone, r.address, r.valid_from, r.valid_to)
                    for r in st.student_versions(t).collect()}
    want_versions = {}
    for sid, states in versions.items():
        start = 0 if states[0][1] is None else 1
        for i, (row, valid_from) in enumerate(states):
            nxt = states[i + 1][1] if i + 1 < len(states) else None
            want_versions[(sid, start + i)] = (row["email"], row["dept_id"], row["phone"], row["address"],
                                               valid_from, nxt)
    assert got_versions == want_versions


def test_changes_edge_cases(spark, tables):
    # Made-up students and changes for the test.
    students = frame(spark, "student", [("S1", "A", "B", "D", "bad-email", None, None, None, None),
                                        ("S2", "A", "B", "D", "ok@x.y", None, None, None, None)])
    changes = spark.createDataFrame(
        [(1, "S1", None, None, None, None, "555", None, None),
         (2, "S1", None, None, None, "good@x.y", None, None, None),
         (3, "S1", "Z", None, None, None, None, None, None),
         (4, "S2", None, None, None, "a@b", None, None, None),
         (5, "N1", "N", None, "D", "n@x.y", None, None, None),
         (6, "N1", "N", "M", "D", "n@x.y", None, None, None),
         (7, "N1", None, None, None, "", None, None, None)],
        "change_seq long, student_id string, first_name string, last_name string, dept_id string,"
        " email string, phone string, address string, changed_at timestamp_ntz")
    t = tables.with_tables(student=students, student_change=changes)
    gate = {r.change_seq: (r.email, r.error) for r in st.student_update_gate(t).collect()}
    assert gate == {1: ("bad-email", "Invalid email format"), 2: ("good@x.y", None), 3: ("good@x.y", None),
                    4: ("a@b", "Invalid email format")}
    merged = {r.student_id: r for r in st.student_upsert(t).collect()}
    assert merged["S1"].first_name == "Z" and merged["S1"].phone is None
    assert merged["N1"].last_name == "M" and merged["N1"].email == "n@x.y"
    skipped = {r.change_seq for r in st.skipped_changes(t).collect()}
    assert skipped == {1, 4, 5, 7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_department_moves_match_model(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    rows, want = _student_dicts(t), {}
    for change in sorted((r.asDict() for r in t.student_change.collect()), key=lambda c: c["change_seq"]):
        before = rows.get(change["student_id"])
        rows |= change_model({} if before is None else {change["student_id"]: before}, [change])[0]
        after = rows.get(change["student_id"])
        if before is not None and before["dept_id"] != after["dept_id"]:
            order = ["dept_id", "first_name", "last_name", "email", "phone", "address"]
            want[change["change_seq"]] = (*(before[c] for c in order), *(after[c] for c in order))
    got = {r.change_seq: tuple(r)[3:] for r in st.student_department_moves(t).collect()}
    assert got == want and want
