"""End-to-end batches: published tables equal the pure jobs, reruns change nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from deanery.plans import batches, enrollment, grades, purge
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import LOAD_ORDER, Tables, table_path

from .conftest import assert_same, data_root
from .models import GRADES, change_model, enroll_model


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _texts(df):
    return sorted(str(tuple(r)) for r in df.collect())


def _store(spark, folder):
    root = tempfile.mkdtemp(prefix="deanery-store-")
    return TableStore(spark, root, os.path.join(data_root(), folder))


def test_enroll_batch_publishes_enrollment_and_audit_together(spark):
    store = _store(spark, "sf0.001")
    t = Tables(spark, store.source)
    out = batches.run_enroll_batch(store, "b1")
    assert _rows(out) == _rows(enrollment.enroll_outcomes(t))
    assert _rows(batches.enrollment_snapshot(store)) == _rows(enrollment.enroll_apply(t))
    assert _rows(batches.last_audit_rows(store, "b1")) == _rows(enrollment.audit_inserts(t))
    audit_before = batches.audit_log(store).count()
    again = batches.run_enroll_batch(store, "b1")
    assert _rows(again) == _rows(out)
    assert batches.audit_log(store).count() == audit_before


def test_stopped_batch_leaves_tables_unchanged_and_rerun_completes(spark):
    store = _store(spark, "sf0.001")
    t = Tables(spark, store.source)
    # A stop after staging but before publishing leaves only unreferenced folders.
    store.stage("b1", "enrollment", enrollment.enroll_apply(t))
    assert not store.committed("b1")
    assert batches.enrollment_snapshot(store).count() == t.enrollment.count()
    batches.run_enroll_batch(store, "b1")
    assert _rows(batches.enrollment_snapshot(store)) == _rows(enrollment.enroll_apply(t))


def test_grade_batch_and_purge(spark):
    store = _store(spark, "sf0.001")
    t = Tables(spark, store.source)
    out = batches.run_grade_batch(store, "g1")
    assert _rows(out) == _rows(grades.grade_outcomes(t))
    assert _rows(batches.enrollment_snapshot(store)) == _rows(grades.grade_apply(t))
    assert _rows(batches.last_audit_rows(store, "g1")) == _rows(grades.audit_updates(t))
    store2 = _store(spark, "sf0.001")
    out = batches.run_dropped_purge(store2, "p1")
    assert _rows(out) == _rows(purge.delete_restricted(t))
    assert _rows(batches.enrollment_snapshot(store2)) == _rows(purge.enrollment_after_delete(t))
    assert _rows(batches.last_audit_rows(store2, "p1")) == _rows(purge.audit_deletes(t))


def test_batches_chain_on_one_store(spark):
    store = _store(spark, "sf0.001")
    batches.run_enroll_batch(store, "b1")
    max_after_enroll = batches.audit_log(store).agg({"audit_id": "max"}).first()[0]
    batches.run_grade_batch(store, "g1")
    first_update = batches.last_audit_rows(store, "g1").first()
    if first_update is not None:
        assert first_update.audit_id == max_after_enroll + 1


def test_a_half_written_commit_does_not_block_the_next(spark):
    store = _store(spark, "sf0.001")
    rows = spark.range(3)
    store.publish("first", replace={"t": store.stage("first", "t", rows)})
    # What a writer stopped in the middle leaves: the start of a record.
    with open(os.path.join(store.root, "commits", "2.json"), "w") as record:
        record.write('{"state": {"t": ')
    again = TableStore(spark, store.root)
    assert again.read("t", None).count() == 3
    again.publish("second", append={"t": again.stage("second", "t", rows)})
    assert store.read("t", None).count() == 6
    assert store.committed("first") and store.committed("second")


def test_only_the_latest_commit_is_read(spark):
    store = _store(spark, "sf0.001")
    for step in range(4):
        store.publish(f"stream@{step}", info={"step": step})
    # Earlier records are made unreadable for the test.
    for number in (1, 2, 3):
        os.remove(os.path.join(store.root, "commits", f"{number}.json"))
    again = TableStore(spark, store.root)
    assert again.info() == {"step": 3}
    assert again.committed("stream@0") and not again.committed("stream@4")


def test_of_two_writers_of_one_commit_one_fails(spark, monkeypatch):
    store = _store(spark, "sf0.001")
    store.publish("first")
    late = TableStore(spark, store.root)
    monkeypatch.setattr(late, "_numbers", lambda: [])
    with pytest.raises(Exception, match="exists"):
        late.publish("second")
    assert not store.committed("second")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_jobs_store_what_they_return(spark, folder):
    source = os.path.join(data_root(), folder)
    t = Tables(spark, source)
    for apply, log, name, sql, log_sql in [
            (batches.enroll_apply, batches.audit_inserts, "enroll_batch",
             enrollment.ENROLL_APPLY_SQL, enrollment.AUDIT_INSERTS_SQL),
            (batches.grade_apply, batches.audit_updates, "grade_batch", grades.GRADE_APPLY_SQL, grades.AUDIT_UPDATES_SQL)]:
        assert_same(apply(spark, source), sql, source)
        assert_same(log(spark, source), log_sql, source)
        stored = store_for(spark, name, source)
        assert_same(stored.read("enrollment"), sql, source)
        assert _texts(stored.read("enrollment_audit")) == _texts(t.enrollment_audit.unionByName(log(spark, source)))
    assert_same(batches.dropped_enrollment_purge(spark, source), purge.DELETE_RESTRICTED_SQL, source)
    assert_same(batches.audit_deletes(spark, source), purge.AUDIT_DELETES_SQL, source)
    stored = store_for(spark, "dropped_enrollment_purge", source)
    assert _texts(stored.read("enrollment")) == _texts(purge.enrollment_after_delete(t))


def test_a_changed_input_gets_a_fresh_store(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "student.parquet"))
    first = store_for(spark, "job", str(tmp_path)).root
    assert store_for(spark, "job", str(tmp_path)).root == first
    spark.range(4).write.mode("append").parquet(str(tmp_path / "student.parquet"))
    assert store_for(spark, "job", str(tmp_path)).root != first
    assert store_for(spark, "job", str(tmp_path), follows=True).root != first


def _day_model(t):
    """The day's three feeds, one entry at a time: the tally of results, and (student, section, grade) of every enrollment."""
    students = {r.student_id: r.asDict() for r in t.student.distinct().collect()}
    before = set(students)
    students, log, _ = change_model(students, [r.asDict() for r in t.student_change.collect()])
    tally, sids = Counter(), {r.change_seq: r.student_id for r in t.student_change.collect()}
    for seq, _, ok, _ in log:
        tally["student_change", "skipped" if not ok else "updated" if sids[seq] in before else "inserted"] += 1
        before |= {sids[seq]} if ok else set()
    requests = [(r.request_seq, r.student_id, r.offering_id) for r in t.enroll_request.collect()]
    stored = t.enrollment.distinct().collect()
    answers = enroll_model(requests, students, {r.offering_id: r.max_capacity for r in t.course_offering.collect()},
                           [(r.enrollment_id, r.student_id, r.offering_id) for r in stored])
    tally.update(("enroll_request", answer) for answer in answers.values())
    enrolled = {r.enrollment_id: [r.student_id, r.offering_id, r.grade] for r in stored}
    enrolled |= {f"ENR{seq:012}": [s, o, None] for seq, s, o in requests if answers[seq].startswith("Success")}
    for r in sorted(t.grade_request.collect(), key=lambda r: r.request_seq):
        ok = r.grade is not None and r.grade.upper() in GRADES
        result = ("Error: Enrollment record not found" if r.enrollment_id not in enrolled else
                  f"Success: Grade updated to {r.grade}" if ok else "Error: Invalid grade provided")
        tally["grade_request", result] += 1
        if result.startswith("Success"):
            enrolled[r.enrollment_id][2] = r.grade
    return dict(tally), enrolled


def test_registrar_day_equals_one_entry_at_a_time_and_survives_any_stop(spark, monkeypatch):
    store = _store(spark, "sf0.001")
    t = Tables(spark, store.source)
    # Made-up feeds for the test: a change inserts a student, who is enrolled and graded on the same day.
    change = ("change_seq", "student_id", "first_name", "last_name", "dept_id", "email")
    offering = t.course_offering.where("max_capacity IS NULL").first().offering_id
    feeds = {
        "student_change": t.student_change.unionByName(spark.createDataFrame(
            [(10**15, "NEW", "N", "M", "D", "n@x.y")], f"{change[0]} long, {' string, '.join(change[1:])} string"), allowMissingColumns=True),
        "enroll_request": t.enroll_request.unionByName(spark.createDataFrame(
            [(10**12 - 1, "NEW", offering)], "request_seq long, student_id string, offering_id string"), allowMissingColumns=True),
        "grade_request": t.grade_request.unionByName(spark.createDataFrame(
            [(10**15, "ENR999999999999", "a-")], "request_seq long, enrollment_id string, grade string"), allowMissingColumns=True)}
    source = tempfile.mkdtemp(prefix="deanery-day-")
    for name in LOAD_ORDER:
        t[name].write.parquet(table_path(source, name))
    for name, rows in feeds.items():
        rows.write.parquet(table_path(source, name))
    store, t = TableStore(spark, store.root, source), Tables(spark, source)
    tally, enrolled = _day_model(t)
    assert enrolled["ENR999999999999"] == ["NEW", offering, "a-"]

    stage, steps = TableStore.stage, []
    for stop_at in (1, 4, 7):
        def stopping(self, *args, stop_at=stop_at, **kwargs):
            steps.append(args[1])
            if len(steps) == stop_at:
                raise RuntimeError("stopped")
            return stage(self, *args, **kwargs)
        steps.clear()
        with monkeypatch.context() as patched:
            patched.setattr(TableStore, "stage", stopping)
            with pytest.raises(RuntimeError):
                batches.run_registrar_day(store, "day")
        for name in ("student", "enrollment", "enrollment_audit"):
            assert store.paths(name) == [table_path(source, name)]
    for _ in range(2):
        got = batches.run_registrar_day(store, "day")
        assert {(r.feed, r.result): r.entries for r in got.collect()} == tally
        assert {r.enrollment_id: [r.student_id, r.offering_id, r.grade] for r in store.read("enrollment").collect()} == enrolled
        added = sum(n for (feed, result), n in tally.items() if feed != "student_change" and result.startswith("Success"))
        log = store.read("enrollment_audit")
        assert log.count() == log.select("audit_id").distinct().count() == t.enrollment_audit.count() + added
