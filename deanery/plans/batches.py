"""End-to-end batches with side effects: decide, write new table versions, publish together.

Each batch stages its outputs under fresh folders and publishes them with
one commit record (see ``deanery.sources.store``). The decisions are staged
first and read back, so the enrollment snapshot and the audit rows are
derived from exactly the same decided rows even if a task is re-run. A batch
id that is already committed is not run again: its stored result is
returned, so a rerun after a stop never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deanery.plans import enrollment, grades, purge, quality, students
from deanery.plans.enrollment import BATCH_ACTOR, BATCH_DATE, BATCH_TIME, ENROLLMENT_COLUMNS
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import SCHEMAS, Tables

ENROLL_RESULT = T.StructType([T.StructField("request_seq", T.LongType()),
                              T.StructField("student_id", T.StringType()),
                              T.StructField("offering_id", T.StringType()),
                              T.StructField("result", T.StringType())])
GRADE_RESULT = T.StructType([T.StructField("request_seq", T.LongType()),
                             T.StructField("enrollment_id", T.StringType()),
                             T.StructField("grade", T.StringType()),
                             T.StructField("result", T.StringType())])
DELETE_RESULT = T.StructType([T.StructField("enrollment_id", T.StringType()),
                              T.StructField("result", T.StringType())])

DAY_RESULT = T.StructType([T.StructField("feed", T.StringType()), T.StructField("result", T.StringType()),
                           T.StructField("entries", T.LongType())])


def store_tables(store: TableStore) -> Tables:
    """The store's current tables, typed, as a ``Tables`` view."""
    return Tables(store.spark, store.source or store.root, read=store.read)


def _once(store: TableStore, batch_id: str, result: str, schema: T.StructType,
          run: Callable[[Tables], None]) -> DataFrame:
    if not store.committed(batch_id):
        run(store_tables(store))
    return store.read(f"{result}.{batch_id}", schema)


def run_enroll_batch(store: TableStore, batch_id: str, requests: DataFrame | None = None,
                     as_of: str = BATCH_DATE, audit_time: str = BATCH_TIME,
                     actor: str = BATCH_ACTOR) -> DataFrame:
    """Decide a request batch, add admitted enrollments, log INSERT rows; publish both together."""
    def run(t: Tables) -> None:
        if requests is not None:
            t = t.with_tables(enroll_request=requests)
        decided_path = store.stage(batch_id, "enroll_outcomes", enrollment.enroll_outcomes(t))
        decided = store.spark.read.schema(ENROLL_RESULT).parquet(decided_path)
        new_enrollment = store.stage(batch_id, "enrollment",
                                     enrollment.enroll_apply(t, as_of, outcomes=decided))
        audit = store.stage(batch_id, "enrollment_audit",
                            enrollment.audit_inserts(t, audit_time, actor, outcomes=decided))
        store.publish(batch_id, replace={"enrollment": new_enrollment, f"enroll_outcomes.{batch_id}": decided_path,
                                         f"enrollment_audit.{batch_id}": audit},
                      append={"enrollment_audit": audit})
    return _once(store, batch_id, "enroll_outcomes", ENROLL_RESULT, run)


def run_grade_batch(store: TableStore, batch_id: str, requests: DataFrame | None = None,
                    audit_time: str = BATCH_TIME, actor: str = BATCH_ACTOR) -> DataFrame:
    """Decide a grade batch, overwrite grades, log UPDATE rows; publish both together."""
    def run(t: Tables) -> None:
        if requests is not None:
            t = t.with_tables(grade_request=requests)
        decided_path = store.stage(batch_id, "grade_outcomes", grades.grade_outcomes(t))
        decided = store.spark.read.schema(GRADE_RESULT).parquet(decided_path)
        new_enrollment = store.stage(batch_id, "enrollment", grades.grade_apply(t, outcomes=decided))
        audit = store.stage(batch_id, "enrollment_audit",
                            grades.audit_updates(t, audit_time, actor, outcomes=decided))
        store.publish(batch_id, replace={"enrollment": new_enrollment, f"grade_outcomes.{batch_id}": decided_path,
                                         f"enrollment_audit.{batch_id}": audit},
                      append={"enrollment_audit": audit})
    return _once(store, batch_id, "grade_outcomes", GRADE_RESULT, run)


def run_registrar_day(store: TableStore, batch_id: str, as_of: str = BATCH_DATE, audit_time: str = BATCH_TIME,
                      actor: str = BATCH_ACTOR) -> DataFrame:
    """Run the day's student changes, then its enrollment requests, then its grade requests, and publish all together.

    Each feed reads what the one before it staged, so a student that a change inserts can be enrolled, and
    the new enrollment graded. Returns how many entries of each feed had which result. The skipped changes
    are stored with their reason, and the answer to every request.
    """
    def run(t: Tables) -> None:
        def staged(name: str, df: DataFrame) -> tuple[str, DataFrame]:
            path = store.stage(batch_id, name, df)
            return path, store.spark.read.schema(df.schema).parquet(path)

        changes_path, changes = staged("student_change_outcomes", students.classify_changes(t.student, t.student_change))
        student_path, student = staged("student", students.student_upsert(t, changes))
        t = t.with_tables(student=student)
        asked_path, asked = staged("enroll_outcomes", enrollment.enroll_outcomes(t))
        inserts_path, inserts = staged("enrollment_audit", enrollment.audit_inserts(t, audit_time, actor, outcomes=asked))
        t = t.with_tables(enrollment=staged("enrolled", enrollment.enroll_apply(t, as_of, outcomes=asked))[1],
                          enrollment_audit=t.enrollment_audit.unionByName(inserts))
        graded_path, graded = staged("grade_outcomes", grades.grade_outcomes(t))
        updates_path = store.stage(batch_id, "enrollment_audit", grades.audit_updates(t, audit_time, actor, outcomes=graded))
        enrollment_path = store.stage(batch_id, "enrollment", grades.grade_apply(t, outcomes=graded))
        skipped = store.stage(batch_id, "skipped_changes", changes.where(~F.col("accepted")).select("change_seq", "student_id", "reason"))
        change = F.when(F.col("inserts"), "inserted").when(F.col("accepted"), "updated").otherwise("skipped")
        tally = store.stage(batch_id, "registrar_day", reduce(DataFrame.unionByName, [
            rows.groupBy(result.alias("result")).agg(F.count(F.lit(1)).alias("entries")).select(F.lit(feed).alias("feed"), "result", "entries")
            for feed, rows, result in (("student_change", changes, change), ("enroll_request", asked, F.col("result")),
                                       ("grade_request", graded, F.col("result")))]))
        store.publish(batch_id, append={"enrollment_audit": [inserts_path, updates_path]}, replace={
            "student": student_path, "enrollment": enrollment_path, f"registrar_day.{batch_id}": tally,
            f"student_change_outcomes.{batch_id}": changes_path, f"skipped_changes.{batch_id}": skipped,
            f"enroll_outcomes.{batch_id}": asked_path, f"grade_outcomes.{batch_id}": graded_path})
    return _once(store, batch_id, "registrar_day", DAY_RESULT, run)


def run_dropped_purge(store: TableStore, batch_id: str, audit_time: str = BATCH_TIME,
                      actor: str = BATCH_ACTOR) -> DataFrame:
    """Delete dropped enrollments without attendance, log DELETE rows; publish both together."""
    def run(t: Tables) -> None:
        decided_path = store.stage(batch_id, "delete_outcomes", purge.delete_restricted(t))
        decided = store.spark.read.schema(DELETE_RESULT).parquet(decided_path)
        kept = store.stage(batch_id, "enrollment", purge.enrollment_after_delete(t, decisions=decided))
        audit = store.stage(batch_id, "enrollment_audit",
                            purge.audit_deletes(t, audit_time, actor, decisions=decided))
        store.publish(batch_id, replace={"enrollment": kept, f"delete_outcomes.{batch_id}": decided_path,
                                         f"enrollment_audit.{batch_id}": audit},
                      append={"enrollment_audit": audit})
    return _once(store, batch_id, "delete_outcomes", DELETE_RESULT, run)


def run_quality_scan(store: TableStore, batch_id: str) -> DataFrame:
    """Run every rule over the store's tables and publish the violations table."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["table_name", "rule", "row_key", "value", "severity"]])

    def run(t: Tables) -> None:
        path = store.stage(batch_id, "violations", quality.quality_scan(t))
        store.publish(batch_id, replace={f"violations.{batch_id}": path})
    return _once(store, batch_id, "violations", schema, run)


def run_student_merge(store: TableStore, batch_id: str) -> DataFrame:
    """Merge the change feed into a new student snapshot; publish it with the skipped-change report."""
    def run(t: Tables) -> None:
        merged = store.stage(batch_id, "student", students.student_upsert(t))
        skipped = store.stage(batch_id, "skipped_changes", students.skipped_changes(t))
        history = store.stage(batch_id, "student_history", students.student_versions(t))
        store.publish(batch_id, replace={"student": merged, f"student.{batch_id}": merged,
                                         f"skipped_changes.{batch_id}": skipped,
                                         f"student_history.{batch_id}": history})
    _once(store, batch_id, "student", SCHEMAS["student"], run)
    return store.read(f"student.{batch_id}", SCHEMAS["student"])


def student_history(store: TableStore, batch_id: str) -> DataFrame:
    """The version history published by a student merge batch."""
    return store.read(f"student_history.{batch_id}", None)


# -- jobs over a source folder -------------------------------------------

def _enrolled(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    store = store_for(spark, "enroll_batch", folder)
    return store, run_enroll_batch(store, "enroll_request")


def _graded(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    store = store_for(spark, "grade_batch", folder)
    return store, run_grade_batch(store, "grade_request")


def _purged(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    store = store_for(spark, "dropped_enrollment_purge", folder)
    return store, run_dropped_purge(store, "dropped_purge")


def enroll_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the folder's enrollment request table as one batch; returns the answer to every request."""
    return _enrolled(spark, folder)[1]


def enroll_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same batch; returns the enrollment table it stored as a new snapshot."""
    return enrollment_snapshot(_enrolled(spark, folder)[0])


def audit_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same batch; returns the INSERT rows it appended to the audit log."""
    return last_audit_rows(_enrolled(spark, folder)[0], "enroll_request")


def grade_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the folder's grade request table as one batch; returns the answer to every request."""
    return _graded(spark, folder)[1]


def grade_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same batch; returns the enrollment table it stored as a new snapshot."""
    return enrollment_snapshot(_graded(spark, folder)[0])


def audit_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same batch; returns the UPDATE rows it appended to the audit log."""
    return last_audit_rows(_graded(spark, folder)[0], "grade_request")


def dropped_enrollment_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the folder's dropped enrollments that have no attendance, and store the table without them."""
    return _purged(spark, folder)[1]


def audit_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same purge; returns the DELETE rows it appended to the audit log."""
    return last_audit_rows(_purged(spark, folder)[0], "dropped_purge")


def registrar_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the folder's student changes, enrollment requests and grade requests as one job; returns the tally of results."""
    return run_registrar_day(store_for(spark, "registrar_daily_run", folder), "day")


def quality_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the folder's tables and publish the violations table."""
    return run_quality_scan(store_for(spark, "quality_scan", folder), "quality_scan")


def student_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's student change feed into a new student snapshot."""
    return run_student_merge(store_for(spark, "student_merge", folder), "student_change")


def student_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The student version history published by the change-feed merge."""
    store = store_for(spark, "student_merge", folder)
    run_student_merge(store, "student_change")
    return student_history(store, "student_change").select(
        "student_id", "version", "email", "dept_id", "phone", "address", "valid_from", "valid_to")


def enrollment_snapshot(store: TableStore) -> DataFrame:
    """The store's current enrollment table."""
    return store.read("enrollment").select(*ENROLLMENT_COLUMNS)


def audit_log(store: TableStore) -> DataFrame:
    """The store's current audit log."""
    return store.read("enrollment_audit")


def last_audit_rows(store: TableStore, batch_id: str) -> DataFrame:
    """Audit rows a committed batch appended."""
    return store.read(f"enrollment_audit.{batch_id}", SCHEMAS["enrollment_audit"])
