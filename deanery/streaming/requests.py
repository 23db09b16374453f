"""Enrollment and grade requests decided continuously, with the same answers as the batches.

Enrollment requests arrive in request order. Each micro-batch is decided by
the batch logic against the state left by earlier micro-batches: the
enrollment table (stored rows plus admitted ones, so repeated pairs are
seen) and the seat table, which has one row per section and is carried
forward instead of being recounted from the enrollment table. Admitted enrollments,
INSERT audit rows, the decisions and the new seat table are published
together per micro-batch.

Grade requests may arrive out of order. Each micro-batch appends the grades
it sets, with their request_seq, to the grade table; of an enrollment's
grades, the one with the largest request_seq counts, so an older request
arriving late never overwrites a newer one. What a micro-batch writes thus
follows its own size. The grades are merged into the enrollment table once
the stream has read all there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deanery.functions.rules import MSG_ENROLLED
from deanery.plans.batches import ENROLL_RESULT, GRADE_RESULT
from deanery.plans.common import distinct_rows, section_seats
from deanery.plans.enrollment import (BATCH_ACTOR, BATCH_DATE, BATCH_TIME, ENROLLMENT_COLUMNS, admitted_rows,
                                      audit_rows, decide_enrollments, max_audit_id)
from deanery.plans.grades import decide_grades, latest_grades, overlay_grades, successful
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import SCHEMAS, table_path
from deanery.streaming.common import read_stream, run_stream

SEATS = T.StructType([T.StructField("offering_id", T.StringType()), T.StructField("max_capacity", T.IntegerType()),
                      T.StructField("seats_taken", T.LongType()), T.StructField("seats_left", T.LongType()),
                      T.StructField("requested", T.BooleanType())])
GRADES = T.StructType([T.StructField("enrollment_id", T.StringType()),
                       T.StructField("new_grade", T.StringType()),
                       T.StructField("grade_seq", T.LongType())])


def _audit_start(store: TableStore) -> int:
    info = store.info()
    if "max_audit_id" in info:
        return int(info["max_audit_id"])
    return max_audit_id(store.read("enrollment_audit"))


def _published_max(audit_path: str, store: TableStore, start: int) -> int:
    top = store.spark.read.schema(SCHEMAS["enrollment_audit"]).parquet(audit_path).agg(F.max("audit_id")).first()[0]
    return int(top if top is not None else start)


def _first_seats(offering: DataFrame, enrollment: DataFrame) -> DataFrame:
    return (offering.select("offering_id", "max_capacity").distinct()
            .join(section_seats(enrollment), "offering_id", "left")
            .select("offering_id", "max_capacity", F.coalesce("seats", F.lit(0)).alias("seats_taken"),
                    F.lit(False).alias("requested")))


def process_enroll_batch(store: TableStore, batch: DataFrame, commit_id: str, as_of: str = BATCH_DATE,
                         audit_time: str = BATCH_TIME, actor: str = BATCH_ACTOR) -> None:
    """Decide one micro-batch of enrollment requests and publish its effects."""
    spark = store.spark
    replace = {}
    if store.has("seats"):
        seats = store.read("seats", SEATS)
    else:
        seats = _first_seats(store.read("course_offering"), store.read("enrollment"))
        # From here on the table holds each stored row once.
        replace["enrollment"] = store.stage(commit_id, "enrollment",
                                            distinct_rows(store.read("enrollment").select(*ENROLLMENT_COLUMNS)))
    # Only stored enrollments of the batch's students can make a request "already enrolled", so the
    # pair lookup reads those instead of de-duplicating the whole table every micro-batch.
    named = batch.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    stored = store.read("enrollment").join(named, "student_id", "left_semi")
    outcomes = decide_enrollments(batch, store.read("student"), store.read("course_offering"),
                                  stored, seats=seats.select("offering_id", F.col("seats_taken").alias("seats")))
    decided_path = store.stage(commit_id, "enroll_outcomes", outcomes)
    decided = spark.read.schema(ENROLL_RESULT).parquet(decided_path)
    added = admitted_rows(decided, as_of)
    added_path = store.stage(commit_id, "enrollment", added)
    start = _audit_start(store)
    audit = audit_rows(spark.read.schema(SCHEMAS["enrollment"]).parquet(added_path), "INSERT", "enrollment_id",
                       start, audit_time, actor)
    audit_path = store.stage(commit_id, "enrollment_audit", audit)
    asked = decided.groupBy("offering_id").agg(F.count(F.when(F.col("result") == MSG_ENROLLED, 1)).alias("gained"))
    taken = F.col("seats_taken") + F.coalesce("gained", F.lit(0))
    replace["seats"] = store.stage(commit_id, "seats", seats.join(asked, "offering_id", "left").select(
        "offering_id", "max_capacity", taken.alias("seats_taken"), (F.col("max_capacity") - taken).alias("seats_left"),
        (F.col("requested") | F.col("gained").isNotNull()).alias("requested")))
    store.publish(commit_id, replace=replace,
                  append={"enrollment": added_path, "enrollment_audit": audit_path,
                          "enroll_outcomes": decided_path},
                  info={"max_audit_id": _published_max(audit_path, store, start)})


def start_enroll_stream(store: TableStore, requests_path: str, once: bool = True,
                        max_files_per_trigger: int | None = None, **stamps: str):
    """Decide enrollment requests as they land under ``requests_path``.

    ``stamps`` are the dates and the account written (as_of, audit_time, actor).
    """
    stream = read_stream(store.spark, requests_path, SCHEMAS["enroll_request"], max_files_per_trigger)
    return run_stream(stream, store, lambda b, cid: process_enroll_batch(store, b, cid, **stamps), "enroll", once)


def enroll_stream_outcomes(store: TableStore) -> DataFrame:
    return store.read("enroll_outcomes", ENROLL_RESULT)


def seat_table(store: TableStore) -> DataFrame:
    """Seats taken and left in every existing section named by a request so far."""
    return store.read("seats", SEATS).where("requested").drop("requested")


def process_grade_batch(store: TableStore, batch: DataFrame, commit_id: str, audit_time: str = BATCH_TIME,
                        actor: str = BATCH_ACTOR) -> None:
    """Decide one micro-batch of grade requests, merge grades, log UPDATE rows; publish together."""
    spark = store.spark
    enrollment = store.read("enrollment")
    decided_path = store.stage(commit_id, "grade_outcomes", decide_grades(batch, enrollment))
    decided = spark.read.schema(GRADE_RESULT).parquet(decided_path)
    grades_path = store.stage(commit_id, "grades", latest_grades(decided))
    ids = distinct_rows(enrollment, "enrollment_id", "student_id", "offering_id")
    changed = successful(decided).select("request_seq", "enrollment_id").join(ids, "enrollment_id")
    start = _audit_start(store)
    audit_path = store.stage(commit_id, "enrollment_audit",
                             audit_rows(changed, "UPDATE", "request_seq", start, audit_time, actor))
    store.publish(commit_id, append={"grades": grades_path, "enrollment_audit": audit_path, "grade_outcomes": decided_path},
                  info={"max_audit_id": _published_max(audit_path, store, start)})


def start_grade_stream(store: TableStore, requests_path: str, once: bool = True,
                       max_files_per_trigger: int | None = None, **stamps: str):
    """Apply grade requests as they land under ``requests_path``.

    ``stamps`` are the time and the account written (audit_time, actor). With ``once``, the grades are
    merged into the enrollment table at the end.
    """
    stream = read_stream(store.spark, requests_path, SCHEMAS["grade_request"], max_files_per_trigger)
    query = run_stream(stream, store, lambda b, cid: process_grade_batch(store, b, cid, **stamps), "grades", once)
    if once:
        merge_grades(store)
    return query


def merge_grades(store: TableStore) -> None:
    """Make the enrollment table with all grades so far its new version, unless it is that already."""
    info, latest = store.info(), store.paths("grades")
    if latest and info.get("merged") != latest:
        path = store.stage("merged", "enrollment", graded_enrollment(store))
        store.publish("merged", replace={"enrollment": path}, info={**info, "merged": latest})


def graded_enrollment(store: TableStore) -> DataFrame:
    """The enrollment table with every grade applied so far."""
    base = distinct_rows(store.read("enrollment").select(*ENROLLMENT_COLUMNS))
    if not store.has("grades"):
        return base
    latest = store.read("grades", GRADES).groupBy("enrollment_id").agg(
        F.max_by("new_grade", "grade_seq").alias("new_grade"), F.max("grade_seq").alias("grade_seq"))
    return overlay_grades(base, latest)


# -- jobs over a source folder --------------------------------------------

def enroll_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's enrollment requests to the end; the decisions, each request once."""
    store = store_for(spark, "enroll_request_stream", folder, follows=True)
    start_enroll_stream(store, table_path(folder, "enroll_request"))
    return enroll_stream_outcomes(store)


def seat_availability_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's enrollment requests to the end; seats taken and left per requested section."""
    store = store_for(spark, "enroll_request_stream", folder, follows=True)
    start_enroll_stream(store, table_path(folder, "enroll_request"))
    return seat_table(store)


def grade_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's grade requests to the end; the decisions, each request once."""
    store = store_for(spark, "grade_request_stream", folder, follows=True)
    start_grade_stream(store, table_path(folder, "grade_request"))
    return store.read("grade_outcomes", GRADE_RESULT)

